"""Run one job over a data folder: ``python -m bibmatch <job> <data_dir> [--out PATH]``.

Without ``--out`` the first rows are shown; with it the full result is
written as parquet.  The session comes from ``SparkSession.builder``, so
``spark-submit`` settings (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import authors, deduplication, evaluation, experiments, features, imports, incremental, pairs, publications, records, titles

MODULES = [records, titles, authors, pairs, features, experiments, incremental, evaluation, publications, deduplication, imports]


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m bibmatch", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"bibmatch-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
