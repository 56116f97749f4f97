"""Run a named job from the command line and write or show its result.

    python -m orderlens list
    python -m orderlens run yoy_sales --data /data/orders --out /data/reports/yoy --format parquet
    python -m orderlens run rfm_segments --data /data/orders --show 30

Jobs are the public functions of the ``orderlens.plans`` modules that take
``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens.plans import basics, customers, cycles, products, rfm, sales, trends

PLAN_MODULES = (cycles, rfm, sales, basics, customers, products, trends)


def available_jobs() -> dict:
    """Job name -> function, for every public ``(spark, data_dir)`` function of the plans."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from orderlens.session import build_session
    spark = build_session(args.master, f"orderlens-{args.job}")
    result = jobs[args.job](spark, args.data)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
