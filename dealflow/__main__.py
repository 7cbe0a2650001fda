"""Run one job from the command line and show or save its result.

    python -m dealflow plans.text.word_count /data/marketplace --show 20
    python -m dealflow plans.text.word_count --option text_path=/data/copy.txt
    python -m dealflow plans.geo.geo_cluster_job --option source_table=deals
    python -m dealflow plans.links.edge_file_pagerank /data/marketplace --option rounds=5 --out /data/ranks

The job is named by its module and function under ``dealflow``; options are
passed to it as keyword arguments (numbers are read as numbers).  With
``--out`` the result is written as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m dealflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under dealflow, e.g. plans.text.word_count")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--option", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"dealflow.{module_name}"), func_name)
    options = dict(item.split("=", 1) for item in args.option)
    spark = SparkSession.builder.appName(f"dealflow {args.job}").getOrCreate()
    folder = [args.data_dir] if args.data_dir else []
    result = job(spark, *folder, **{k: _value(v) for k, v in options.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
