"""Command line: ``python -m cabtrace <command> <paths...>``.

Commands:
  trip-length   <trip_lines.parquet> <out_folder>
  ride-revenue  <segment_lines.parquet> <trips_folder> <revenue_folder> [--spec | --text]
  stored-revenue <trips> <revenue_folder>

Input lines may also be plain text files. With --text, trips are stored as text lines instead of
a table; stored-revenue continues from either form when ride-revenue stopped after its first step.

The process exits with status 0 only when every stage succeeded; any failure
(unreadable input, existing output folder, failed stage) exits with status 1.
"""

from __future__ import annotations

import logging
import sys

from .plans import commands
from .session import build_session

USAGE = __doc__


def run(argv: list[str]) -> int:
    if not argv:
        print(USAGE, file=sys.stderr)
        return 2
    command, args = argv[0], argv[1:]
    options = {a for a in args if a in ("--spec", "--text")}
    args = [a for a in args if a not in options]

    def ride_revenue(spark):
        if "--text" in options:
            return commands.ride_revenue_text(spark, *args)
        return commands.ride_revenue_report(spark, *args, mode="spec" if "--spec" in options else "compat")

    jobs = {
        "trip-length": (2, lambda s: commands.trip_length_report(s, *args)),
        "ride-revenue": (3, ride_revenue),
        "stored-revenue": (2, lambda s: commands.revenue_from_stored_trajectories(s, *args)),
    }
    if command not in jobs or len(args) != jobs[command][0] or len(options) > (command == "ride-revenue"):
        print(USAGE, file=sys.stderr)
        return 2
    spark = build_session()
    try:
        result = jobs[command][1](spark)
        for key, value in result.counts.items():
            print(f"{key}: {value}")
        return 0
    except Exception:
        logging.exception("%s failed", command)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
