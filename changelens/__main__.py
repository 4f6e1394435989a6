"""Run one job over a table folder and write its result as Parquet into a new folder.

    python -m changelens <job> <tables_folder> <output_folder> [--master local[8]]

Streaming jobs run over the input available at start and stop.
"""

from __future__ import annotations

import argparse
import os

from changelens import jobs
from changelens.session import build_session
from changelens.streaming import jobs as stream_jobs

STREAMING = {
    "current_orders_stream",
    "enriched_orders_stream",
    "customer_360_stream",
    "revenue_by_window_stream",
    "change_topic_landing_stream",
}


def _input_bytes(folder: str) -> int:
    if not os.path.isdir(folder):
        return 0
    total = 0
    for root, _, files in os.walk(folder):
        total += sum(os.path.getsize(os.path.join(root, f)) for f in files)
    return total


def main() -> None:
    parser = argparse.ArgumentParser(prog="changelens")
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--cores", type=int, default=os.cpu_count() or 8)
    args = parser.parse_args()
    run = getattr(stream_jobs if args.job in STREAMING else jobs, args.job)
    spark = build_session(f"changelens-{args.job}", _input_bytes(args.tables), args.cores, args.master)
    run(spark, args.tables).write.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
