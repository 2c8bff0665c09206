"""The command-line entry points, run in-process against the test session."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from numflow.__main__ import main
from numflow.operators import ingest as ops
from numflow.session import fresh_dir, read_table
from numflow.sources.tables import Lakehouse


def test_ingest_then_spell_from_the_command_line(spark, tables_small):
    root = fresh_dir(spark, "test-cli")
    read_table(spark, tables_small, "messages").write.parquet(f"{root}/topic")
    lake_root = f"{root}/lake"
    main([
        "ingest", "--lake", lake_root, "--checkpoint", f"{root}/ckpt",
        "--topic-path", f"{root}/topic", "--starting-offsets", "earliest", "--once",
    ])
    lake = Lakehouse(lake_root)
    typed = ops.typed(read_table(spark, tables_small, "messages"))
    assert lake.raw(spark).count() == ops.valid_rows(typed).count()

    hour = lake.raw(spark).select("ingestion_date", "ingestion_hour").first()
    main([
        "transform", "--lake", lake_root, "--date", str(hour.ingestion_date),
        "--hour", str(int(hour.ingestion_hour)), "--run-time", "2024-11-26 08:00:00",
    ])
    silver = lake.silver(spark)
    assert silver.count() == lake.raw(spark).count()
    assert silver.where(F.col("number").between(0, 9999) & F.col("number_to_french").isNull()).count() == 0

    main(["backfill", "--lake", lake_root, "--run-time", "2024-11-27 08:00:00"])
    assert lake.silver(spark).count() == 2 * lake.raw(spark).count()

    main(["repair-silver", "--lake", lake_root])
    main(["undo-retries", "--lake", lake_root])
    main(["compact", "--lake", lake_root, "--before", "2100-01-01"])
    assert lake.silver(spark).count() == lake.raw(spark).count() == ops.valid_rows(typed).count()


@pytest.mark.parametrize("command", [["transform", "--date", "2024-11-25", "--hour", "7"], ["backfill"]])
def test_a_mistyped_lake_fails(spark, command):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main([*command, "--lake", fresh_dir(spark, "test-absent") + "/nowhere"])


def test_query_from_the_command_line(spark, tables_small, capsys):
    main(["sql", "--lake", fresh_dir(spark, "test-query"), "--query", "SELECT count(*) + 41 AS n FROM raw_numbers"])
    assert "|41 |" in capsys.readouterr().out
