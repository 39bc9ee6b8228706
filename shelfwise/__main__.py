"""Command line: run one job over a folder of stored tables.

    python -m shelfwise JOB TABLE_FOLDER [--out PATH] [--format parquet|csv|json] [--master local[8]]

Without ``--out`` the first rows are printed. ``python -m shelfwise --list``
names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from shelfwise.plans import (dashboard, exports, file_uploads, imports, maintenance, monthly, planning, refresh, stock_control,
                             storefront)

MODULES = (dashboard, storefront, maintenance, imports, refresh, exports, file_uploads, planning, monthly, stock_control)


def jobs() -> dict:
    """Public functions of (spark, root) in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("run_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    from shelfwise.session import build_session

    spark = build_session(args.master, f"shelfwise-{args.job}")
    result = table[args.job](spark, args.root)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
