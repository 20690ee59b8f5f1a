"""Run one named query from the command line.

    python -m tidelog QUERY TABLES_DIR [--out PATH] [--show N] [--master URL] [--checkpoint-dir DIR]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder.  ``python -m tidelog --list`` names every query.
"""

from __future__ import annotations

import argparse
import inspect

from tidelog.plans import billing, captured, clickstream, feeds, fraud, ingest, journeys, logs, metrics, streams, topics, watch
from tidelog.session import build_session

MODULES = [clickstream, topics, fraud, journeys, watch, logs, ingest, captured, metrics, streams, billing, feeds]


def available() -> dict:
    """Every plan function of (spark, tables_dir) by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidelog", description="Run a tidelog query over a folder of tables.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, used when the session names none")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing tables folder; see --list")
    spark = build_session(args.master, conf={"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None)
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
