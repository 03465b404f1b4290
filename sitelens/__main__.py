"""Run one job from the command line.

    python -m sitelens JOB DATA_DIR [--out PATH] [--master MASTER] [--show N]

JOB is a job name such as ``kpis`` or ``build_marts``; ``--list`` prints them.
With ``--out`` the result is written there as Parquet, otherwise the first
rows are printed. Under ``spark-submit`` leave ``--master`` out.
"""

from __future__ import annotations

import argparse
import sys

from sitelens.plans import analytics, dashboard, ingest, marts, models, streams, traffic
from sitelens.session import build_session

MODULES = (models, dashboard, traffic, ingest, marts, streams, analytics)
ALIASES = {"stg_pageviews": models.staged_pageviews, "stg_engagement": models.staged_engagement,
           "stg_users": models.staged_users, "session_summary": traffic.session_summary}


def jobs() -> dict:
    found = dict(ALIASES)
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == \
                    module.__name__ and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sitelens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(args.master, f"sitelens-{args.job}")
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
