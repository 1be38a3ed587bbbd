"""Run one job from the command line.

    python -m relframe order_totals /data/tables --show 20
    python -m relframe category_sales /data/tables --out /shared/reports/category_sales
    python -m relframe --list

A job is any public function of ``relframe.plans.shop``, ``relframe.plans.prices``,
``relframe.plans.blog``, ``relframe.plans.content``, ``relframe.plans.jobs`` or ``relframe.streaming`` that
needs no more than ``(spark, root)``.  With ``--out`` the result is written there as Parquet (refusing a folder that exists);
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import blog, content, jobs, prices, shop
from .session import build_session, work_dir
from .sources import write_table
from .streaming import blog as blog_streams
from .streaming import shop as shop_streams

MODULES = [shop, prices, blog, content, jobs, shop_streams, blog_streams]


def available_jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or func.__module__ != module.__name__:
                continue
            signature = inspect.signature(func)
            params = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if params == ["spark", "root"] and signature.return_annotation == "DataFrame":
                found.setdefault(name, func)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m relframe", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints and job state")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, func in sorted(found.items()):
            print(f"{name:45s} {(inspect.getdoc(func) or '').splitlines()[0]}")
        return 0
    if args.job not in found or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    spark = build_session(args.master or "local[*]", checkpoint_dir=args.checkpoint_dir) \
        if args.master or args.checkpoint_dir else build_session()
    work_dir(spark)
    result = found[args.job](spark, args.root)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
