"""Streaming jobs over the flight feed.

Every job writes its sink so that a micro-batch run twice (after a failure between
the write and the checkpoint commit) leaves the same result: batches are written
under ``batch_id=<n>`` with dynamic partition overwrite (or, for a small result
table, by replacing it whole), and per-key state -- running counts, each flight's
first record -- lives in Spark's state store, checkpointed with the query in the
folder given by the caller.
"""

from __future__ import annotations


from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.replies import STATUS_OK
from aerolake.functions.timeparse import flight_time, hour_start
from aerolake.sources import feed as feedlib
from aerolake.sources import writers
from aerolake.streaming.feed_stream import read_feed_stream, records_of, unique_lines

BATCH = "batch_id"
# Files per micro-batch: enough to keep a cluster busy, few enough to bound a batch.
FILES_PER_BATCH = 8


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df.where(F.col(BATCH) < batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    writers.overwrite_partitions(df.withColumn(BATCH, F.lit(batch_id)), path, [BATCH])


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- ingest


def ingest_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    loaded_names: DataFrame,
    sink_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append the records of each new feed file to ``sink_dir``; unreadable lines to quarantine.

    A file whose name is already in ``loaded_names`` (column ``source_file``) or was
    written by an earlier batch is skipped.  Written names are kept in a small
    manifest (``_files``, one row per file) beside the rows.
    """

    manifest = f"{sink_dir}/_files"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen = loaded_names.select("source_file")
        earlier = _earlier_batches(spark, manifest, batch_id)
        if earlier is not None:
            seen = seen.unionByName(earlier.select("source_file"))
        fresh = batch.join(seen.distinct(), "source_file", "left_anti")
        lines = unique_lines(fresh)
        rows = records_of(lines).select(*feedlib.LANDED_COLUMNS)
        _write_batch(rows, sink_dir, batch_id)
        _write_batch(feedlib.feed_quarantine(lines), quarantine_dir, batch_id)
        # One row per file written, read by later batches instead of the rows.
        _write_batch(fresh.select("source_file").distinct(), manifest, batch_id)

    _run(read_feed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(per_batch), checkpoint)


def ingested_rows(spark: SparkSession, sink_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(sink_dir).drop(BATCH)
    except AnalysisException:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in feedlib.LANDED_COLUMNS))


# ---------------------------------------------------------------- hourly departures


def airport_movements_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint: str,
    delay_hours: int = 6,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Hourly actual departures per origin, dropping records older than the watermark.

    The watermark for a file is the greatest event time of all earlier files (in
    name order) minus ``delay_hours``; a record whose event time is earlier is
    dropped.  Within a micro-batch the files are ordered by name and each gets the
    running maximum of the files before it; across batches the maximum is read back
    from the stored marks (``_marks``, one row per batch), so it survives restarts.
    """
    marks = f"{sink_dir}/_marks"
    delay = F.expr(f"INTERVAL {delay_hours} HOURS")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        recs = records_of(unique_lines(batch)).select(
            "source_file", F.col("icao_aerodromo_origem").alias("airport"), flight_time("partida_real").alias("t")
        ).where(F.col("airport").isNotNull() & F.col("t").isNotNull())
        per_file = recs.groupBy("source_file").agg(F.max("t").alias("file_max"))
        # One row per file of the batch: the window runs over a handful of rows.
        before = F.max("file_max").over(Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1))
        earlier = _earlier_batches(spark, marks, batch_id)
        prior = earlier.agg(F.max("max_event")).scalar() if earlier is not None else F.lit(None).cast("timestamp_ntz")
        per_file = per_file.select("source_file", (F.greatest(before, prior) - delay).alias("mark"))
        kept = recs.join(per_file, "source_file").where(F.col("mark").isNull() | (F.col("t") >= F.col("mark")))
        counts = kept.groupBy("airport", hour_start("t").alias("window_start")).agg(
            F.count(F.lit(1)).alias("departures")
        )
        _write_batch(counts, sink_dir, batch_id)
        _write_batch(recs.agg(F.max("t").alias("max_event")), marks, batch_id)

    _run(read_feed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(per_batch), checkpoint)


def airport_movements_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Final hourly departures: window counts summed over all batches."""
    s = spark.read.parquet(sink_dir)
    return s.groupBy("airport", F.col("window_start").cast("timestamp_ntz").alias("window_start")).agg(
        F.sum("departures").cast("bigint").alias("departures")
    )


# ---------------------------------------------------------------- pending lookups


def pending_lookups_stream(
    spark: SparkSession,
    landing_dir: str,
    log: DataFrame,
    sink_dir: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Emit once each airport code of the feed that has never been looked up successfully.

    Each batch takes its codes not found in the log, keeps per code the first file
    (in name order) that carries it, and drops codes emitted by earlier batches.
    The emitted codes are bounded by the number of airports.
    """
    found = log.where((F.col("status") == STATUS_OK) & F.col("icao").isNotNull()).select("icao").distinct()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        recs = records_of(unique_lines(batch))
        codes = recs.select(
            F.explode(F.array("icao_aerodromo_origem", "icao_aerodromo_destino")).alias("icao"), "source_file"
        ).where(F.col("icao").isNotNull())
        first = codes.join(found, "icao", "left_anti").groupBy("icao").agg(F.min("source_file").alias("first_file"))
        earlier = _earlier_batches(spark, sink_dir, batch_id)
        if earlier is not None:
            first = first.join(earlier.select("icao"), "icao", "left_anti")
        _write_batch(first, sink_dir, batch_id)

    _run(read_feed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(per_batch), checkpoint)


# ---------------------------------------------------------------- first delivery per flight


FEED_FLIGHT_KEY = ("icao_empresa_aerea", "numero_voo", "icao_aerodromo_origem", "partida_prevista")


def feed_dedup_stream(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Keep each flight's first delivery: the first record by (file, line, item) per key.

    A native streaming aggregation keeps, per flight key, the smallest record by
    (file, line, item) in Spark's state store, so a batch only touches the state
    of its own keys.  In update mode every key of a batch comes out again; files
    arrive in name order, so a key is new exactly when its first record's file is
    later than every file of the earlier batches, whose greatest name each batch
    stores as its mark (``_marks``, one row per batch).
    """
    rest = ["source_file", "line_no", "item", *[c for c in feedlib.FLIGHT_COLUMNS if c not in FEED_FLIGHT_KEY]]
    recs = records_of(read_feed_stream(spark, landing_dir, files_per_batch))
    for k in FEED_FLIGHT_KEY:
        recs = recs.where(F.col(k).isNotNull())
    firsts = recs.groupBy(*FEED_FLIGHT_KEY).agg(
        F.min(F.struct(*rest)).alias("first"), F.max("source_file").alias("last_file")
    )
    cols = ["source_file", "line_no", "item", *feedlib.FLIGHT_COLUMNS]
    marks = f"{sink_dir}/_marks"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier_batches(spark, marks, batch_id)
        rows = batch.select(*FEED_FLIGHT_KEY, "first.*", "last_file")
        if earlier is not None:
            before = earlier.agg(F.max("last_file")).scalar()
            rows = rows.where(before.isNull() | (F.col("source_file") > before))
        _write_batch(rows.select(*cols), sink_dir, batch_id)
        _write_batch(batch.agg(F.max("last_file").alias("last_file")), marks, batch_id)

    _run(firsts.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)


# ---------------------------------------------------------------- running counts


def cancellation_counts_stream(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Running records, cancellations and last file per carrier, refreshed after every file.

    A native streaming aggregation (its state lives in the checkpoint); each batch
    rewrites the whole, carrier-sized result table.
    """
    recs = records_of(read_feed_stream(spark, landing_dir, files_per_batch)).where(
        F.col("icao_empresa_aerea").isNotNull()
    )
    counts = recs.groupBy(F.col("icao_empresa_aerea").alias("carrier")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("situacao_voo") == "CANCELADO").alias("cancelled"),
        F.max("source_file").alias("last_file"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        writers.replace_table(batch, sink_dir)

    _run(counts.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint)
