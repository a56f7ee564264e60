"""Writers of the silver and gold layers and of the lookup log.

Whole tables switch from the old copy to the new one at once (:func:`replace_table`);
partitioned tables replace single partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``, which :func:`read_current` reads.

    A table has two copies' room, the folders ``copy_a`` and ``copy_b``.  The new rows are
    written where the current ones are not, and only then does a new line in the small
    ``current`` folder name that copy.  So a stop at any point leaves the old or the new table
    readable, ``df`` may come from the table itself, and no more than two copies take up disk.
    """
    spark = df.sparkSession
    version, copy = _current_copy(spark, path) or (0, "b")
    other = "a" if copy == "b" else "b"
    df.write.mode("overwrite").parquet(f"{path}/copy_{other}")
    line = spark.createDataFrame([(version + 1, other)], _CURRENT_SCHEMA)
    line.coalesce(1).write.mode("append").json(f"{path}/current")


_CURRENT_SCHEMA = "version bigint, copy string"


def _current_copy(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        row = spark.read.schema(_CURRENT_SCHEMA).json(f"{path}/current").agg(F.max(F.struct("version", "copy"))).first()[0]
    except AnalysisException:
        return None
    return row and (row["version"], row["copy"])


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that :func:`replace_table` last finished writing at ``path``, None if none."""
    current = _current_copy(spark, path)
    return spark.read.parquet(f"{path}/copy_{current[1]}") if current else None


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_log_csv(df: DataFrame, path: str, partition_col: str = "run_date", run_id: str = "1") -> None:
    """Add log rows as ';' CSV with a header, one folder per ``partition_col`` value and run.

    Only the run's own folders are written (dynamic partition overwrite): files of other
    runs, also on the same date, are never touched, and a run that is retried under its
    ``run_id`` replaces its own rows instead of logging its lookups twice.
    """
    (
        df.withColumn("run_id", F.lit(run_id))
        .repartition(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col, "run_id")
        .option("sep", ";")
        .option("header", True)
        .csv(path)
    )


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
