"""Command-line entry for the batch and streaming jobs.

    python -m lendscope.jobs funding-gap SOURCE TARGET [--quarantine PATH]
    python -m lendscope.jobs validate SOURCE REPORT QUARANTINE
    python -m lendscope.jobs upsert TABLE EXPORTS [--initial LOANS]
    python -m lendscope.jobs stream-ingest LANDING TABLE QUARANTINE CHECKPOINT [--once]
    python -m lendscope.jobs stream-totals TABLE TARGET CHECKPOINT [--once]
    python -m lendscope.jobs stream-daily TABLE TARGET CHECKPOINT [--once]

Paths may be on any file system Spark can reach.
"""

from __future__ import annotations

import argparse

from lendscope.plans import ingest
from lendscope.session import build_session
from lendscope.streaming import exports as streaming


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendscope.jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    gap = sub.add_parser("funding-gap", help="raw loan export lines -> loans with the gap recomputed")
    gap.add_argument("source")
    gap.add_argument("target")
    gap.add_argument("--quarantine")

    validate = sub.add_parser("validate", help="per-file report and quarantine for every export file")
    for name in ("source", "report", "quarantine"):
        validate.add_argument(name)

    upsert = sub.add_parser("upsert", help="merge export snapshots into the versioned loan table")
    upsert.add_argument("table")
    upsert.add_argument("exports")
    upsert.add_argument("--initial")

    stream_ingest = sub.add_parser("stream-ingest", help="continuously ingest landing loan export files")
    for name in ("landing", "table", "quarantine", "checkpoint"):
        stream_ingest.add_argument(name)
    stream_ingest.add_argument("--once", action="store_true", help="process what has landed, then stop")

    for job in ("stream-totals", "stream-daily"):
        agg = sub.add_parser(job, help="running aggregates of the ingest table")
        for name in ("table", "target", "checkpoint"):
            agg.add_argument(name)
        agg.add_argument("--once", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"lendscope-{args.job}")
    if args.job == "funding-gap":
        ingest.funding_gap_job(spark, args.source, args.target, args.quarantine)
    elif args.job == "validate":
        ingest.export_validation_job(spark, args.source, args.report, args.quarantine)
    elif args.job == "upsert":
        print(ingest.loan_snapshot_upsert_job(spark, args.table, args.exports, args.initial))
    elif args.job == "stream-ingest":
        streaming.start_loan_ingest(
            spark, args.landing, args.table, args.quarantine, args.checkpoint, available_now=args.once,
        ).awaitTermination()
    else:
        start = streaming.start_country_totals if args.job == "stream-totals" else streaming.start_daily_sector_arrivals
        start(spark, args.table, args.target, args.checkpoint, available_now=args.once).awaitTermination()


if __name__ == "__main__":
    main()
