"""Run one query or job from the command line.

    python -m meterflow QUERY DATA_DIR [--out PATH] [--show N]

``QUERY`` is the name of a public function of a ``meterflow.plans`` module that
takes ``(spark, data_dir)``; ``--list`` prints them. With ``--out`` the result is
written as Parquet to PATH, otherwise its first rows are shown. Submit with
``spark-submit`` (or run under a local session) so Spark settings come from the
usual places.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from meterflow.plans import feeds, forecasting, history, streams, topic


def available() -> dict:
    """Query name -> function, for every public ``(spark, data_dir, ...)`` plan function."""
    out = {}
    for module in (topic, feeds, history, forecasting, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen query."""
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name in sorted(queries):
            print(name)
        return
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing DATA_DIR; see --list")
    spark = SparkSession.builder.appName(f"meterflow-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
