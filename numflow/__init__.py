"""numflow: streaming number ingestion, French enrichment and pipeline monitoring on Spark.

The package is organised by role:

* ``functions``  column expressions (payload typing, French spelling, UTC clocks, series labels)
* ``operators``  DataFrame -> DataFrame building blocks that work on batch and streaming frames
* ``sources``    table layouts, readers, catalog registration and replay-safe writers
* ``streaming``  Structured Streaming jobs (ingest router, live counters)
* ``plans``      end-to-end jobs over a folder of tables, each returning a DataFrame
"""

__version__ = "0.1.0"
