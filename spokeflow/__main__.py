"""Command line: run one report over a tables folder and store the result.

    python -m spokeflow list
    python -m spokeflow run REPORT --tables DIR --out PATH [--master local[8]]

The result is written as Parquet to ``--out`` (which must not exist).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spokeflow.catalog import REPORTS
from spokeflow.session import scale_settings


def apply_scale_settings(spark: SparkSession, tables_dir: str) -> None:
    """Size shuffles and splits for the input, keeping any value set at submit time."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    size = fs.getContentSummary(jvm_path).getLength()
    explicit = spark.sparkContext.getConf()
    for key, value in scale_settings(size, spark.sparkContext.defaultParallelism).items():
        if not explicit.contains(key) and not key.startswith("spark.sql.streaming.stateStore"):
            spark.conf.set(key, value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokeflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder with ride_lines, weather_lines, ride_store")
    run.add_argument("--out", required=True, help="Parquet output path (must not exist)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            print(name)
        return 0
    builder = SparkSession.builder.appName(f"spokeflow-{args.report}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    apply_scale_settings(spark, args.tables)
    REPORTS[args.report](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
