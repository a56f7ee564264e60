"""The flight feed as a file stream.

Feed files land in a folder, one file per delivered feed file, each holding the
file's lines as ``(source_file, line_no, line)`` (each line number once).  Spark's
file source takes new files in arrival (modification-time) order, a bounded number
per micro-batch, and records the files it has taken in its checkpoint, so a
restarted query neither re-reads nor skips a file.  ``trigger(availableNow=True)``
processes what is there and stops, which is how the daily batch uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources import feed as feedlib

LANDING_SCHEMA = "source_file string, line_no bigint, line string"


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of landed feed lines, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")  # by default, files a week older than the newest are skipped for good
        .parquet(landing_dir)
    )


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each (file, line number) once."""
    return lines.groupBy("source_file", "line_no").agg(F.min("line").alias("line"))


def records_of(lines: DataFrame) -> DataFrame:
    """Flight records of feed lines (static or streaming), with file, line and item."""
    return feedlib.parse_feed(lines)
