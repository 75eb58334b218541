"""Command line: ``python -m cyclewatch refresh TABLES OUT`` or ``python -m cyclewatch job NAME TABLES OUT``.

``refresh`` stages, builds every mart, runs the checks and exports CSV into
OUT (rerunning resumes). ``job`` runs one named job and writes its result as
Parquet to OUT. Cluster settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from cyclewatch.plans import queries
from cyclewatch.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cyclewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="stage, build, check and export")
    refresh.add_argument("tables")
    refresh.add_argument("out")
    job = sub.add_parser("job", help="run one named job and write it as Parquet")
    job.add_argument("name")
    job.add_argument("tables")
    job.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        from cyclewatch.plans.refresh import refresh_all

        report = refresh_all(spark, args.tables, args.out, fail_on_violation=False).collect()
        for row in report:
            print(f"{row.step}\t{row.status}\t{row.detail}")
        return 1 if any(r.status in ("failed", "blocked") for r in report) else 0
    fn = getattr(queries, args.name, None)
    if fn is None or args.name.startswith("_"):
        print(f"unknown job {args.name}", file=sys.stderr)
        return 2
    fn(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
