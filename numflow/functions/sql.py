"""The library's payload parsing and French spelling as functions that SQL statements can call by name.

They are SQL functions made from the same column expressions as everything else here, so they give the same
results, are optimized like any other expression, and run no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from numflow.functions.french import spell_french
from numflow.functions.payload import parse_number


def create_sql_functions(
    spark: SparkSession, parse_name: str = "parse_payload", spell_name: str = "spell_french"
) -> None:
    """Create both functions for the session, replacing earlier ones of these names.

    ``parse_payload(text)`` gives the payload's 32-bit number or NULL, ``spell_french(number)`` the spelling of
    0 to 9999 or NULL. Neither fails on any argument.
    """
    _create(spark, parse_name, "payload STRING", "INT", parse_number(F.col("payload")))
    _create(spark, spell_name, "number INT", "STRING", spell_french(F.col("number")))


def _create(spark: SparkSession, name: str, parameter: str, result: str, body: Column) -> None:
    text = _sql_text(spark, parameter, body)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameter}) RETURNS {result} RETURN {text}")


def _sql_text(spark: SparkSession, parameter: str, body: Column) -> str:
    """The expression as Spark writes it in SQL. ``${`` is broken up, as statements take it for a variable."""
    row = spark.createDataFrame([], parameter).select(body)
    return row._jdf.queryExecution().analyzed().expressions().head().child().sql().replace("${", "$' || '{")
