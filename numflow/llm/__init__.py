"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over a table of documents and a function ``(spark, tables_dir)`` that
applies it to a whole stored table. Documents have an integer ``doc_id`` and a ``text``; any other columns
are carried or ignored, never required to be absent.
"""
