"""Command line: list the jobs, or run one over a folder of raw tables.

    python -m hamper list
    python -m hamper run monthly_sales_summary /data/shop --out /data/out/summary
    python -m hamper run quality_report /data/shop --show 60
    python -m hamper run top_products /data/shop --set as_of=2025-12-01 --set k=10

Without --out the first rows are printed; with it the result is written as
Parquet (overwriting that folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hamper.plans import checks, customers, incremental, loads, models, planning, star, streams, web
from hamper.session import build_session


def _takes_spark_and_root(fn: Callable) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "root"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules: functions taking (spark, root)."""
    found = {}
    for module in (star, checks, web, models, planning, loads, customers, streams, incremental):
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_") and _takes_spark_and_root(fn)):
                found[name] = fn
    return dict(sorted(found.items()))


def parameters(job: Callable, given: list[str]) -> dict[str, object]:
    """Arguments for a job from name=value texts, each of its default's type."""
    known = {n: p.default for n, p in list(inspect.signature(job).parameters.items())[2:]}
    out = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{text!r} sets none of this job's parameters: {', '.join(known) or 'it has none'}")
        out[name] = type(known[name])(value) if isinstance(known[name], (int, float)) else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hamper", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'hamper list'")
    try:
        chosen = parameters(available[args.job], args.set)
    except ValueError as e:
        parser.error(str(e))
    spark = SparkSession.getActiveSession() or build_session(args.master or "local[*]")
    df = available[args.job](spark, args.root, **chosen)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
