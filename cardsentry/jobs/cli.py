"""Command-line entry points for the screening jobs.

    python -m cardsentry.jobs.cli load-history     --files PATH --tables ROOT
    python -m cardsentry.jobs.cli load-profiles    --files PATH --tables ROOT
    python -m cardsentry.jobs.cli load-gazetteer   --files PATH --tables ROOT
    python -m cardsentry.jobs.cli ingest-scores    --jdbc-url URL --jdbc-table TABLE --tables ROOT
    python -m cardsentry.jobs.cli score-live       --kafka HOST:PORT --topic TOPIC --tables ROOT [--start first] [--console]
    python -m cardsentry.jobs.cli score-live       --messages PATH --tables ROOT [--start 0:1200,1:980] [--once]
    python -m cardsentry.jobs.cli backfill         --messages PATH --tables ROOT --name RUN [--slice-hours 24]
    python -m cardsentry.jobs.cli compact-profiles --tables ROOT
    python -m cardsentry.jobs.cli refresh-profiles --tables ROOT --name LOAD_NAME
    python -m cardsentry.jobs.cli quarantine       --messages PATH --tables ROOT

``--files PATH`` names raw export files (CSV); ``--tables ROOT`` is the shared
folder of stored tables.  ``score-live`` reads Kafka or a folder that stored topic
records are added to; ``--start`` counts for its first start only.  Profiles and
the gazetteer must be loaded before scoring.  The checkpoint folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardsentry.session import configure
from cardsentry.streaming.source import NEWEST, kafka_message_stream, parse_start, stored_stream_from

TABLES = ("ledger", "history_aside", "profiles", "gazetteer", "member_scores", "live", "backfill",
          "message_aside")


def table_paths(root: str) -> dict[str, str]:
    """Folder of each stored table below ``root``."""
    return {name: f"{root.rstrip('/')}/{name}" for name in TABLES}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsentry")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-history", "load-profiles", "load-gazetteer"):
        p = sub.add_parser(name)
        p.add_argument("--files", required=True)
        p.add_argument("--tables", required=True)
    p = sub.add_parser("ingest-scores")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--jdbc-table", required=True)
    p.add_argument("--lower", type=int, required=True, help="smallest member_id")
    p.add_argument("--upper", type=int, required=True, help="largest member_id")
    p.add_argument("--ranges", type=int, default=8)
    p.add_argument("--tables", required=True)
    p = sub.add_parser("score-live")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="Kafka servers")
    source.add_argument("--messages", help="stored topic records (Parquet)")
    p.add_argument("--topic", help="Kafka topic")
    p.add_argument("--tables", required=True)
    p.add_argument("--start", type=parse_start, default=NEWEST,
                   help="where the first start begins: first, newest or partition:offset pairs")
    p.add_argument("--once", action="store_true", help="end when all present records are scored")
    p.add_argument("--console", action="store_true", help="also print every verdict batch")
    p.add_argument("--max-offsets", type=int, default=1_000_000, help="records per micro-batch at most")
    p.add_argument("--compact-every", type=int, default=100, help="fold stream state every this many batches")
    p = sub.add_parser("backfill")
    p.add_argument("--name", required=True, help="name of this run; the same name resumes it, another range needs another name")
    p.add_argument("--messages", required=True, help="stored topic records (Parquet)")
    p.add_argument("--tables", required=True)
    p.add_argument("--slice-hours", type=float, default=24.0)
    p = sub.add_parser("compact-profiles")
    p.add_argument("--tables", required=True)
    p = sub.add_parser("refresh-profiles")
    p.add_argument("--tables", required=True)
    p.add_argument("--name", required=True, help="name of the new profile load")
    p = sub.add_parser("quarantine")
    p.add_argument("--messages", required=True, help="stored topic records (Parquet)")
    p.add_argument("--tables", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "score-live" and args.kafka and not args.topic:
        parser.error("--kafka needs --topic")
    spark = configure(SparkSession.builder.appName(f"cardsentry-{args.command}").getOrCreate())
    t = table_paths(args.tables)
    from cardsentry.jobs import loads
    from cardsentry.sources import files

    if args.command == "load-history":
        loads.load_history(files.history_lines_from_files(spark, args.files), t["ledger"], t["history_aside"])
    elif args.command == "load-profiles":
        loads.load_profile_files(spark, files.lookup_rows_from_files(spark, args.files), t["profiles"])
    elif args.command == "load-gazetteer":
        loads.load_gazetteer(files.gazetteer_rows_from_files(spark, args.files), t["gazetteer"])
    elif args.command == "ingest-scores":
        from cardsentry.sinks.tables import replace_table
        from cardsentry.sources.ranges import read_jdbc_in_ranges

        source = read_jdbc_in_ranges(spark, args.jdbc_url, args.jdbc_table, "member_id", args.lower, args.upper,
                                     args.ranges)
        replace_table(source.select("member_id", F.col("score").cast("int").alias("score"), "updated_at"),
                      t["member_scores"])
    elif args.command == "score-live":
        from cardsentry.streaming import scoring as live

        if args.kafka:
            messages = kafka_message_stream(spark, args.kafka, args.topic, args.start, args.max_offsets)
        else:
            messages = stored_stream_from(spark, args.messages, args.start, f"{t['live']}/start")
        query = live.start_stream_scoring(
            messages,
            loads.current_profiles(spark, t["profiles"]),
            loads.stored_coordinates(spark, t["gazetteer"]),
            live.ScoringLayout(t["live"]),
            available_now=args.once,
            sink_format="console" if args.console else None,
            compact_every=args.compact_every,
        )
        query.awaitTermination()
    elif args.command == "backfill":
        from cardsentry.jobs.backfill import BackfillLayout, run_backfill

        run_backfill(spark.read.parquet(args.messages), loads.current_profiles(spark, t["profiles"]),
                     loads.stored_coordinates(spark, t["gazetteer"]), BackfillLayout(f"{t['backfill']}/{args.name}"),
                     int(args.slice_hours * 3600), profile_table=t["profiles"])
    elif args.command == "compact-profiles":
        loads.compact_profiles(spark, t["profiles"])
    elif args.command == "refresh-profiles":
        loads.refresh_stored_profiles(spark, t["profiles"], t["ledger"], t["member_scores"], args.name)
    elif args.command == "quarantine":
        loads.quarantine_messages(spark.read.parquet(args.messages), t["message_aside"])


if __name__ == "__main__":
    main()
