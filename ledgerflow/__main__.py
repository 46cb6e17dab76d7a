"""Command line: load extracts into named tables, run one job over an extract folder, or load the student feed.

    python -m ledgerflow load /data/extracts ledger --catalog /shared/catalog
    python -m ledgerflow show ledger.tp_taxreceipt_collect --catalog /shared/catalog
    python -m ledgerflow job plans.receipts:receipt_daily_totals /data/extracts --out /data/reports/daily
    python -m ledgerflow stream-students --servers broker:9092 --topics student-feed,student-feed-retry \\
        --url jdbc:mysql://db/school --table student --checkpoint /shared/checkpoints/students
"""

from __future__ import annotations

import argparse
import importlib

from ledgerflow.session import build_session


def load_tables(args: argparse.Namespace) -> None:
    """Load the four extracts into a database that later runs find by its name."""
    from ledgerflow.plans.loads import load_all_extracts
    spark = build_session("ledgerflow load", catalog_dir=args.catalog)
    load_all_extracts(spark, args.base, args.database).show(truncate=False)


def show_table(args: argparse.Namespace) -> None:
    """Print the first rows of a stored table."""
    from ledgerflow.sinks.catalog import show_preview, table_query
    show_preview(table_query(build_session("ledgerflow show", catalog_dir=args.catalog), args.table))


def run_job(args: argparse.Namespace) -> None:
    """Run one job of (spark, base) and write or show its result."""
    module_name, func_name = args.job.split(":")
    job = getattr(importlib.import_module(f"ledgerflow.{module_name}"), func_name)
    spark = build_session(f"ledgerflow {func_name}", shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.base)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=True)


def stream_students(args: argparse.Namespace) -> None:
    """Load the student feed from Kafka into the database until stopped."""
    from ledgerflow.sources.topics import kafka_topics
    from ledgerflow.streaming.students import student_stream_load
    spark = build_session("ledgerflow student feed")
    messages = kafka_topics(spark, args.servers, args.topics, max_offsets_per_trigger=args.max_offsets)
    props = {"user": args.user, "password": args.password} if args.user else {}
    query = student_stream_load(spark, messages, args.url, args.table, args.checkpoint, props,
                                echo_path=args.echo, quarantine_path=args.quarantine, trigger=args.trigger)
    query.awaitTermination()


def main() -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the four extracts into a named database")
    load.add_argument("base", help="folder holding the extract tables")
    load.add_argument("database", help="database to create or reload")
    load.set_defaults(func=load_tables)
    show = sub.add_parser("show", help="print the first rows of a stored table")
    show.add_argument("table", help="database.table")
    show.set_defaults(func=show_table)
    for command in (load, show):
        command.add_argument("--catalog", help="folder of a lasting catalog; a cluster's own metastore needs none")
    job = sub.add_parser("job", help="run a job of (spark, base) and write or show its result")
    job.add_argument("job", help="module:function under ledgerflow, e.g. plans.receipts:receipt_daily_totals")
    job.add_argument("base", help="folder holding the extract tables")
    job.add_argument("--out", help="where to write the result")
    job.add_argument("--format", default="parquet")
    job.add_argument("--shuffle-partitions", type=int, default=None)
    job.set_defaults(func=run_job)
    stream = sub.add_parser("stream-students", help="load the student feed into the database until stopped")
    stream.add_argument("--servers", required=True)
    stream.add_argument("--topics", default="student-feed,student-feed-retry")
    stream.add_argument("--url", required=True)
    stream.add_argument("--table", default="student")
    stream.add_argument("--user")
    stream.add_argument("--password")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--echo")
    stream.add_argument("--quarantine", help="folder for bad messages; without it the first one stops the stream")
    stream.add_argument("--trigger", default="5 seconds")
    stream.add_argument("--max-offsets", type=int, default=None)
    stream.set_defaults(func=stream_students)
    args = parser.parse_args()
    args.func(args)


if __name__ == "__main__":
    main()
