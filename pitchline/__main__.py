"""Command line: load CSV tables, build the curated tables, or run one query and save its result.

    python -m pitchline load CSV_FOLDER RAW_FOLDER
    python -m pitchline build RAW_FOLDER [--league 3001]
    python -m pitchline run plans.teams.most_wins RAW_FOLDER --out OUT_FOLDER [--format parquet|csv]

``load`` turns delivered ``<table>.csv`` files into the raw tables that the other
commands read.  ``run`` takes a query by its function name under ``pitchline`` and writes the
result with Spark, so nothing passes through the driver.  The session is the
one ``spark-submit`` or the environment configures; ``spark.checkpoint.dir``
must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from pitchline.config import DEFAULT_LEAGUE
from pitchline.sources.csv import write_csv


def _query(name: str):
    module, _, function = name.rpartition(".")
    return getattr(importlib.import_module(f"pitchline.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitchline")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="turn delivered CSV tables into raw tables")
    load.add_argument("delivery", help="folder of <table>.csv files or folders")
    load.add_argument("raw", help="folder to write, which holds none of the tables yet")
    load.add_argument("--one-line-rows", action="store_true", help="no value holds a line break: read each large file with many tasks")
    build = sub.add_parser("build", help="write the eight curated tables and print their row counts")
    build.add_argument("raw")
    build.add_argument("--league", type=int, default=DEFAULT_LEAGUE)
    build.add_argument("--out", default=None, help="store folder (default: below spark.checkpoint.dir)")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query", help="function under pitchline, e.g. plans.teams.most_wins")
    run.add_argument("raw")
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pitchline-{args.command}").getOrCreate()
    if args.command == "load":
        from pitchline.plans.answers import load_delivery

        load_delivery(spark, args.delivery, args.raw, not args.one_line_rows)
    elif args.command == "build":
        from pitchline.plans.curated import build_curated_tables

        for row in build_curated_tables(spark, args.raw, args.league, args.out).collect():
            print(f"{row.table_name}\t{row.row_count}")
    else:
        df = _query(args.query)(spark, args.raw)
        if args.format == "csv":
            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
