"""Command-line entry points: ``python -m numflow COMMAND ...``; ``--help`` lists the commands."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from numflow.plans import layers, repair, transform, whole_run
from numflow.sources.messages import DEFAULT_TOPIC, read_messages
from numflow.sources.tables import Lakehouse, create_tables, recover_partitions, table_names
from numflow.streaming.ingest import DEFAULT_TRIGGER, start_ingest


#: Commands that mend a lake and need no more than its place.
REPAIRS = {
    "repair-silver": repair.repair_silver,
    "undo-retries": repair.undo_retried_batches,
    "replay-quarantine": repair.replay_quarantine,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="numflow")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="route the message topic into the raw and quarantine layers")
    ingest.add_argument("--lake", required=True, help="root folder of the layers")
    ingest.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    ingest.add_argument("--bootstrap-servers", help="broker list; omit to read a recorded topic")
    ingest.add_argument("--topic", default=DEFAULT_TOPIC)
    ingest.add_argument("--topic-path", help="folder of a recorded topic (Parquet)")
    ingest.add_argument("--starting-offsets", default="earliest", choices=["earliest", "latest"])
    ingest.add_argument("--max-per-trigger", type=int, help="cap on records (or files) per batch")
    ingest.add_argument("--trigger", default=DEFAULT_TRIGGER, help="processing-time trigger")
    ingest.add_argument("--tables", action="store_true", help="create the catalog tables and keep them current")
    ingest.add_argument("--once", action="store_true", help="process what is available, then stop")

    hourly = sub.add_parser("transform", help="spell one ingestion hour into the silver layer")
    hourly.add_argument("--lake", required=True)
    hourly.add_argument("--date", required=True, help="UTC ingestion date, YYYY-MM-DD")
    hourly.add_argument("--hour", required=True, help="ingestion hour, 7 or 07")
    hourly.add_argument("--run-time", help="transformation time (default: now)")

    live = sub.add_parser("transform-live", help="spell new raw rows as ingestion appends them")
    live.add_argument("--lake", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--trigger", default="60 seconds", help="interval between batches")
    live.add_argument("--once", action="store_true", help="stop once everything stored is spelled")

    backfill = sub.add_parser("backfill", help="spell every hour of the raw layer into silver")
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--run-time", help="transformation time (default: now)")
    backfill.add_argument("--per-hour", action="store_true", help="one append per ingestion hour")
    for spelling in (hourly, backfill):
        spelling.add_argument("--tables", action="store_true", help="keep the silver catalog table current")

    whole = sub.add_parser("run", help="create the tables, ingest what the topic holds, spell every new hour")
    whole.add_argument("--lake", required=True)
    whole.add_argument("--checkpoint", required=True)
    whole.add_argument("--bootstrap-servers", help="broker list; omit to read a recorded topic")
    whole.add_argument("--topic", default=DEFAULT_TOPIC)
    whole.add_argument("--topic-path", help="folder of a recorded topic (Parquet)")

    for name, job in REPAIRS.items():
        sub.add_parser(name, help=job.__doc__.splitlines()[0]).add_argument("--lake", required=True)
    compact = sub.add_parser("compact", help="merge the files of closed hours")
    compact.add_argument("--lake", required=True)
    compact.add_argument("--before", required=True, help="first day whose batches may still be replayed, YYYY-MM-DD")

    query = sub.add_parser("sql", help="show the result of a query over the stored layers")
    query.add_argument("--lake", required=True)
    query.add_argument("--query", default=layers.LAYER_OVERVIEW_SQL, help="default: rows per day and layer")
    query.add_argument("--rows", type=int, default=100, help="how many rows to show")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job on the active (or a new) session."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"numflow-{args.command}").getOrCreate()
    lake = Lakehouse(args.lake.rstrip("/"))
    if args.command == "ingest":
        messages = read_messages(
            spark,
            topic=args.topic,
            starting_offsets=args.starting_offsets,
            bootstrap_servers=args.bootstrap_servers,
            path=args.topic_path,
            max_per_trigger=args.max_per_trigger,
            positions=f"{args.checkpoint.rstrip('/')}/start_positions",
        )
        query = start_ingest(
            spark,
            messages,
            lake,
            args.checkpoint,
            trigger=args.trigger,
            available_now=args.once,
            tables=create_tables(spark, lake) if args.tables else None,
        )
        query.awaitTermination()
    elif args.command == "transform":
        raw = lake.raw(spark, must_exist=True)
        transform.transform_hour(raw, lake.silver_path, args.date, args.hour, args.run_time)
    elif args.command == "transform-live":
        start_live_spelling(
            spark, lake, args.checkpoint, trigger=args.trigger, available_now=args.once
        ).awaitTermination()
    elif args.command == "backfill":
        raw = lake.raw(spark, must_exist=True)
        transform.backfill(raw, lake.silver_path, args.run_time, per_hour=args.per_hour)
    elif args.command == "run":
        messages = read_messages(spark, topic=args.topic, bootstrap_servers=args.bootstrap_servers, path=args.topic_path)
        whole_run.run_all(spark, lake, messages, args.checkpoint)
    elif args.command in REPAIRS:
        REPAIRS[args.command](spark, lake)
    elif args.command == "compact":
        repair.compact_layers(spark, lake, args.before)
    elif args.command == "sql":
        layers.sql_over_lake(spark, lake, args.query).show(args.rows, truncate=False)
    if args.command in ("transform", "backfill") and args.tables:
        recover_partitions(spark, table_names()["silver"])


if __name__ == "__main__":
    main()
