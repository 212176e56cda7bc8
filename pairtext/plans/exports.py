"""Jobs that read the raw CSV export files, one table row per file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.session import run_dir
from pairtext.sources import csv_files as cf
from pairtext.sources import csv_folder, csv_ranges
from pairtext.sources.tables import read_table

CSV_EXPORTS = "csv_exports"


def exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CSV_EXPORTS)


def load_exports(spark: SparkSession, files: DataFrame,
                 job: str = "parse_exports") -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of the export files, parsed once and staged in the shared folder."""
    target = f"{run_dir(spark, job)}/parsed"
    cf.parse_exports(files).write.parquet(target)
    parsed = spark.read.parquet(target)
    return cf.parsed_records(parsed), cf.parsed_rejects(parsed)


def parse_pair_csv(spark: SparkSession, root: str, rejects_target: str | None = None) -> DataFrame:
    """One typed row per well-formed export record; malformed records go to a JSON report.

    The report (file_name, split, record, reason, excerpt) is written to ``rejects_target``,
    by default a fresh folder of this run.
    """
    records, rejects = load_exports(spark, exports(spark, root), "parse_pair_csv")
    rejects_target = rejects_target or f"{run_dir(spark, 'parse_pair_csv')}/rejects"
    rejects.write.mode("overwrite").json(rejects_target)
    return records


def parse_pair_csv_line_mode(spark: SparkSession, root: str) -> DataFrame:
    """The exports read with default CSV options, one record per physical line."""
    return cf.parse_exports_line_mode(exports(spark, root))


def import_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None,
                      schema: T.StructType | None = None) -> DataFrame:
    """Load a folder of export files by path and account for every record, per file.

    Returns file_name, split (the name up to its first hyphen), header, loaded and rejected
    records, and how many loaded ones lack an article or highlights. See `csv_folder` for the
    tables that it writes below ``out_dir``.
    """
    found = csv_folder.import_folder(spark, folder, out_dir, schema)
    lacking = [F.col(c).isNull() if c in found.records.columns else F.lit(True) for c in ("article", "highlights")]
    loaded = found.records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(lacking[0] | lacking[1]).alias("incomplete"))
    rejected = found.rejects.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    counts = found.headers.join(loaded, "file_name", "left").join(rejected, "file_name", "left").na.fill(0)
    return counts.select("file_name", F.split("file_name", "-")[0].alias("split"), "header", "loaded", "rejected", "incomplete")


def load_split_csvs(spark: SparkSession, paths: list[str], schema: T.StructType, rejects_target: str | None = None) -> DataFrame:
    """The rows of one CSV file per split, however large each is, in one table.

    Every file is read by many tasks (see `csv_ranges`). Records that do not fit their file's
    header are written to ``rejects_target`` with the file's path, by default a fresh folder.
    """
    loaded = [csv_ranges.read_csv_file(spark, path, schema) for path in paths]
    rejects_target = rejects_target or f"{run_dir(spark, 'load_split_csvs')}/rejects"
    rejects = [bad.withColumn("path", F.lit(path)) for path, (_, bad) in zip(paths, loaded)]
    reduce(DataFrame.unionByName, rejects).write.mode("overwrite").json(rejects_target)
    return reduce(DataFrame.unionByName, [rows for rows, _ in loaded])
