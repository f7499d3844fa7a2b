"""Command line: run one job over a folder of tables and save its result.

    python -m tidewater list
    python -m tidewater run top_ten_words /data/tables /warehouse/top_ten_words
    python -m tidewater run top_ten_words /data/tables --show 10

Jobs are the ``(spark, data_dir)`` functions of ``tidewater.plans``. ``run`` saves the result as
a new Parquet table at the given path (which must not exist) or prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from tidewater.plans import deliveries, numbers, organisations, people, profiles, school, text, workforce

_MODULES = (text, numbers, people, workforce, school, organisations, deliveries, profiles)


def jobs() -> dict[str, object]:
    """Every table-reading job by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("out", nargs="?", help="new Parquet table for the result")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of saving")
    run.add_argument("--master", default=None, help="Spark master; default: the session's own")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(f"{name:32s} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if not args.out and not args.show:
        parser.error("give an output path or --show N")

    from pyspark.sql import SparkSession
    from tidewater.session import RECOMMENDED_CONF
    from tidewater.sources.sinks import save_table

    builder = SparkSession.builder.appName(f"tidewater-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        save_table(result, args.out)


if __name__ == "__main__":
    main()
