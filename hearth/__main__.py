"""Command line: run one job over a folder of tables and save its result.

    python -m hearth <job> <tables_dir> <output_folder> [--format parquet|csv|json]

The session comes from the environment (``spark-submit`` settings or the
defaults of the installation); results are written with the same writers
the library uses and an existing output folder is never replaced.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hearth import jobs
from hearth.sources.files import write_table


def job_names() -> list[str]:
    hidden = {"load", "work_dir"}
    return sorted(n for n in dir(jobs) if not n.startswith("_") and n not in hidden and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hearth", description="Run a housing-market job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hearth-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    write_table(result, args.output, args.format)


if __name__ == "__main__":
    main()
