"""Command line: run one report, or the dashboard refresh, over a folder of tables.

    python -m quotacast report regional_forecast --root /data/revops [--out /data/out/regional --format csv]
    python -m quotacast refresh --root /data/revops --out /data/out/refresh
"""

from __future__ import annotations

import argparse
import inspect

from quotacast import jobs
from quotacast.plans import refresh
from quotacast.session import build_session
from quotacast.sources import store
from quotacast.sources.tables import open_tables


def _reports() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotacast", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="run one report")
    report.add_argument("name", choices=_reports())
    report.add_argument("--root", required=True, help="folder holding <table>.parquet for each table")
    report.add_argument("--out", help="where to write the result; shown on screen when absent")
    report.add_argument("--rows", type=int, default=50, help="how many rows to show on screen (default 50)")
    report.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    report.add_argument("--master", help="Spark master, e.g. local[8]; the cluster default when absent")
    batch = commands.add_parser("refresh", help="write the summary, regional and risk files and the snapshot")
    batch.add_argument("--root", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "refresh":
        for name, path in refresh.refresh(open_tables(spark, args.root), args.out).items():
            print(f"{name}: {path}")
        return
    result = getattr(jobs, args.name)(spark, args.root)
    if not args.out:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        store.write_csv(result, args.out)
    else:
        result.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
