"""Streams over tables stored as folders of part files, and starts that were interrupted."""

from __future__ import annotations

import pytest

from numflow.plans import ingestion, monitoring
from numflow.session import read_table, stream_path
from numflow.sources.messages import read_messages
from numflow.streaming.counters import current_totals
from numflow.streaming.ingest import stream_id_for
from tests.conftest import as_multiset


@pytest.fixture(scope="module")
def tables_in_parts(spark, tables_small, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("messages", "metric_events"):
        read_table(spark, tables_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [ingestion.source_messages, monitoring.stream_counters])
def test_stream_result_is_the_same_for_a_folder(spark, tables_small, tables_in_parts, job):
    assert as_multiset(job(spark, tables_in_parts).collect()) == as_multiset(job(spark, tables_small).collect())


@pytest.mark.parametrize("job", [ingestion.ingest_messages, ingestion.scheduled_ingest])
def test_ingest_reads_a_folder(spark, tables_in_parts, job):
    wanted = ingestion.valid_rows(spark, tables_in_parts).select("number").collect()
    assert as_multiset(job(spark, tables_in_parts).select("number").collect()) == as_multiset(wanted)


def test_batch_counts_of_a_folder(spark, tables_in_parts):
    counts = ingestion.batch_counts(spark, tables_in_parts).collect()
    assert sum(r.total for r in counts) == read_table(spark, tables_in_parts, "messages").count()


def test_latest_misses_nothing_between_two_starts(spark, tables_small, tmp_path):
    messages = read_table(spark, tables_small, "messages").where("partition = 0")
    middle = messages.agg({"offset": "max"}).first()[0] // 2
    path, checkpoint = str(tmp_path / "messages.parquet"), str(tmp_path / "checkpoint")
    messages.where(messages["offset"] <= middle).write.parquet(path)

    def run() -> None:
        stream = read_messages(
            spark, path=stream_path(str(tmp_path), "messages"), starting_offsets="latest", positions=f"{checkpoint}/start"
        )
        query = stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    run()
    messages.where(messages["offset"] > middle).write.mode("append").parquet(path)
    run()
    got = spark.read.parquet(str(tmp_path / "out")).select("offset").collect()
    assert as_multiset(got) == as_multiset(messages.where(messages["offset"] > middle).select("offset").collect())


def test_latest_after_an_interrupted_first_start(spark, tables_small, tmp_path):
    (tmp_path / "start" / "_temporary").mkdir(parents=True)
    path, positions = f"{tables_small}/messages.parquet", str(tmp_path / "start")

    def delivered(name: str) -> int:
        stream = read_messages(spark, path=f"{path[:-1]}[t]", starting_offsets="latest", positions=positions)
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        return spark.table(name).count()

    assert delivered("first_latest") == 0 and delivered("second_latest") == 0


def test_latest_of_an_empty_topic_keeps_what_comes_next(spark, tables_small, tmp_path):
    messages, path = read_table(spark, tables_small, "messages"), str(tmp_path / "topic")
    messages.where("false").write.parquet(path)
    for come in (0, messages.count()):
        stream = read_messages(spark, path=path, starting_offsets="latest", positions=str(tmp_path / "start"))
        query = stream.writeStream.format("memory").queryName(f"empty_latest_{come}").trigger(availableNow=True)
        query.start().awaitTermination()
        assert spark.table(f"empty_latest_{come}").count() == come
        messages.write.mode("append").parquet(path)


def test_stream_id_after_an_interrupted_first_start(spark, tmp_path):
    (tmp_path / "stream_id").mkdir()
    first = stream_id_for(spark, str(tmp_path))
    assert first and stream_id_for(spark, str(tmp_path)) == first


def test_totals_before_the_first_batch_are_empty(spark, tmp_path):
    assert current_totals(spark, str(tmp_path / "none")).collect() == []
