"""Incremental loads: new feed files, pending airport lookups, monthly periods, upserts.

Each job comes in two parts: a function of ``(spark, root)`` that returns what the
run would add or produce, and a ``*_into`` / ``run_*`` function that also writes it
to the target tables.  Re-running a writer with the same input changes nothing:
file loads skip names already present, partition loads replace only their
partition, and upserts keep the latest row per key.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.replies import STATUS_OK, airport_fields, reply_status
from aerolake.functions.timeparse import period_text
from aerolake.operators.relational import latest_per_key
from aerolake.plans import duckdb_sql as q
from aerolake.plans.dimensions import _AIRPORT_FIELD_SQL, airport_code_roles, log_run_date
from aerolake.plans.silver import CLEAN_REGISTRY_SELECT, FEED_FIELDS_SQL, _feed_json_cte, clean_flight_times, clean_registry
from aerolake.sources import feed as feedlib
from aerolake.sources import lookup, tables, writers

LOG_NOT_FOUND = "n encontrado"


# ---------------------------------------------------------------- airport lookups


def flight_codes(flights: DataFrame) -> DataFrame:
    """Distinct non-null origin and destination codes of flight records: ``icao``."""
    return airport_code_roles(flights).select("icao")


def feed_and_flight_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct airport codes of the landed records and of the feed's readable objects."""
    landed = tables.flight_records(spark, root).select("icao_aerodromo_origem", "icao_aerodromo_destino")
    fed = feedlib.parse_feed(tables.flight_feed(spark, root)).select(
        "icao_aerodromo_origem", "icao_aerodromo_destino"
    )
    return flight_codes(landed.unionByName(fed))


def airports_from_replies(replies: DataFrame) -> DataFrame:
    """The airport table: one typed row per code whose reply is a found airport."""
    ok = replies.where(reply_status("body") == STATUS_OK)
    return ok.select(F.col("icao_param").alias("lookup_code"), airport_fields("body").alias("r")).select(
        "lookup_code", "r.*"
    )


def log_rows(codes: DataFrame, replies: DataFrame, run_date: dt.date) -> DataFrame:
    """One log row per code sent: ``icao``, ``status`` (ok / not_found / failed), ``run_date``."""
    answered = replies.select(F.col("icao_param").alias("icao"), reply_status("body").alias("status"))
    return codes.join(answered, "icao", "left").select(
        "icao",
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.lit(run_date).alias("run_date"),
    )


def build_airports(spark, root: str) -> DataFrame:
    """The airport dimension: each airport code flights use, looked up once.

    Replies come from the stored answers of the lookup service; a code it does not
    answer is a failed lookup and, like a not-found one, gives no row.
    """
    codes = flight_codes(tables.flight_records(spark, root))
    replies = lookup.stored_replies(codes, tables.airport_service(spark, root))
    return airports_from_replies(replies)


BUILD_AIRPORTS_SQL = f"""
WITH {q.CODES_CTE}, {q.REPLIES_CTE}
SELECT icao_param AS lookup_code, {_AIRPORT_FIELD_SQL}
FROM replies WHERE status = 'ok' AND icao_param IN (SELECT icao FROM codes)
"""


def run_build_airports(
    spark: SparkSession,
    flights: DataFrame,
    replies_for,
    airports_path: str,
    log_path: str,
    run_date: dt.date,
    run_id: str | None = None,
) -> DataFrame:
    """Look up every airport code of ``flights`` once; write the table and append the log.

    ``replies_for(codes)`` returns the replies (see :mod:`aerolake.sources.lookup`).
    The replies are stored once and both outputs are derived from that copy.  A run that is
    repeated under its own ``run_id`` replaces its log rows; any other run adds to them.
    """
    codes = flight_codes(flights)
    replies = lookup.store_replies(replies_for(codes))
    airports = airports_from_replies(replies)
    writers.replace_table(airports, airports_path)
    writers.append_log_csv(log_rows(codes, replies, run_date), log_path, run_id=run_id or uuid.uuid4().hex)
    return airports


def lookup_outcomes(replies: DataFrame) -> DataFrame:
    """One row per code asked: ``icao``, ``status``, ``attempts``, ``http_status``, ``body``."""
    return replies.select(
        F.col("icao_param").alias("icao"), reply_status("body").alias("status"), "attempts", "http_status", "body"
    )


def pending_lookups(codes: DataFrame, log: DataFrame) -> DataFrame:
    """Codes that still need a lookup: never logged ('new') or never found ('retry')."""
    summary = (
        log.where(F.col("icao").isNotNull())
        .groupBy("icao")
        .agg(F.max(F.col("status") == STATUS_OK).alias("found"))
    )
    return (
        codes.join(summary, "icao", "left")
        .where(F.col("found").isNull() | ~F.col("found"))
        .select("icao", F.when(F.col("found").isNull(), F.lit("new")).otherwise(F.lit("retry")).alias("reason"))
    )


def incremental_airport_lookup(spark, root: str) -> DataFrame:
    """Airport codes of landed and fed flights that still need a lookup, with the reason."""
    return pending_lookups(feed_and_flight_codes(spark, root), tables.lookup_log(spark, root))


_FEED_CODES_CTE = f"""{_feed_json_cte('flight_feed')},
fed AS (SELECT {FEED_FIELDS_SQL} FROM objs),
codes AS (
  SELECT icao_aerodromo_origem AS icao FROM flight_records WHERE icao_aerodromo_origem IS NOT NULL
  UNION SELECT icao_aerodromo_destino FROM flight_records WHERE icao_aerodromo_destino IS NOT NULL
  UNION SELECT icao_aerodromo_origem FROM fed WHERE icao_aerodromo_origem IS NOT NULL
  UNION SELECT icao_aerodromo_destino FROM fed WHERE icao_aerodromo_destino IS NOT NULL)"""

INCREMENTAL_AIRPORT_LOOKUP_SQL = f"""
WITH {_FEED_CODES_CTE},
s AS (SELECT icao, bool_or(status = 'ok') AS found FROM lookup_log WHERE icao IS NOT NULL GROUP BY icao)
SELECT c.icao, CASE WHEN s.found IS NULL THEN 'new' ELSE 'retry' END AS reason
FROM codes c LEFT JOIN s ON s.icao = c.icao
WHERE s.found IS NULL OR NOT s.found
"""


def airport_updates(existing_ok: DataFrame, pending: DataFrame, replies: DataFrame) -> DataFrame:
    """Airport rows to merge: every existing code, and each pending code now found.

    ``name``, ``county`` and ``country_iso`` come from the current reply; an existing
    code whose reply is no longer a found airport keeps its row with NULL fields.
    """
    found = replies.where(reply_status("body") == STATUS_OK).select(
        F.col("icao_param").alias("icao"), airport_fields("body").alias("r")
    ).select("icao", F.col("r.name").alias("name"), F.col("r.county").alias("county"),
             F.col("r.country_iso").alias("country_iso"))
    old = existing_ok.join(found, "icao", "left").withColumn("source", F.lit("existing"))
    new = pending.select("icao").join(found, "icao", "inner").withColumn("source", F.lit("new"))
    return old.unionByName(new)


def airport_dimension_merge(spark, root: str) -> DataFrame:
    """The airport dimension after an incremental lookup: existing codes plus newly found ones."""
    log = tables.lookup_log(spark, root)
    existing = log.where((F.col("status") == STATUS_OK) & F.col("icao").isNotNull()).select("icao").distinct()
    pending = feed_and_flight_codes(spark, root).join(existing, "icao", "left_anti")
    service = tables.airport_service(spark, root)
    codes = existing.unionByName(pending)
    replies = lookup.stored_replies(codes, service)
    return airport_updates(existing, pending, replies).select("icao", "name", "county", "country_iso", "source")


AIRPORT_DIMENSION_MERGE_SQL = f"""
WITH {_FEED_CODES_CTE}, {q.REPLIES_CTE}, {q.KNOWN_CTE},
existing AS (SELECT DISTINCT icao FROM lookup_log WHERE status = 'ok' AND icao IS NOT NULL)
SELECT e.icao, k.name, k.county, k.country_iso, 'existing' AS source
FROM existing e LEFT JOIN known k ON k.icao = e.icao
UNION ALL
SELECT c.icao, k.name, k.county, k.country_iso, 'new'
FROM codes c JOIN known k ON k.icao = c.icao
WHERE c.icao NOT IN (SELECT icao FROM existing)
"""


def merge_airports(spark: SparkSession, found: DataFrame, airports_path: str) -> None:
    """Upsert typed airport rows (see :func:`airports_from_replies`) by ``lookup_code``.

    New codes are inserted and codes looked up again replace their row.
    """
    current = writers.read_current(spark, airports_path)
    merged = found
    if current is not None:
        merged = current.join(found.select("lookup_code"), "lookup_code", "left_anti").unionByName(
            found.select(*current.columns)
        )
    writers.replace_table(merged, airports_path)


def lookup_log_after_run(log: DataFrame, codes: DataFrame, replies: DataFrame, run_date: dt.date) -> DataFrame:
    """Earlier log rows (status spelled 'ok' / 'not_found', dated by file) plus this run's rows."""
    earlier = log.select(
        "icao",
        F.when(F.col("status") == LOG_NOT_FOUND, F.lit("not_found")).otherwise(F.col("status")).alias("status"),
        log_run_date().alias("run_date"),
    )
    return earlier.unionByName(log_rows(codes, replies, run_date))


def lookup_log_append(spark, root: str, run_date: dt.date = dt.date(2022, 1, 10)) -> DataFrame:
    """The lookup log after looking up every flight airport code on ``run_date``."""
    codes = flight_codes(tables.flight_records(spark, root))
    replies = lookup.stored_replies(codes, tables.airport_service(spark, root))
    return lookup_log_after_run(tables.lookup_log(spark, root), codes, replies, run_date)


LOOKUP_LOG_APPEND_SQL = f"""
WITH {q.CODES_CTE}, {q.REPLIES_CTE}
SELECT icao, CASE WHEN status = 'n encontrado' THEN 'not_found' ELSE status END AS status,
       CAST(strptime(regexp_extract(log_file, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS run_date
FROM lookup_log
UNION ALL
SELECT c.icao, coalesce(r.status, 'failed'), DATE '2022-01-10'
FROM codes c LEFT JOIN replies r ON r.icao_param = c.icao
"""


def run_incremental_lookup(
    spark: SparkSession,
    codes: DataFrame,
    log: DataFrame,
    replies_for,
    log_path: str,
    airports_path: str,
    run_date: dt.date,
) -> DataFrame:
    """Look up the pending codes only, append their log rows and merge found airports."""
    pending = pending_lookups(codes, log)
    replies = lookup.store_replies(replies_for(pending.select("icao")))
    # Airports first: a code that is logged as found is never looked up again.
    merge_airports(spark, airports_from_replies(replies), airports_path)
    writers.append_log_csv(log_rows(pending.select("icao"), replies, run_date), log_path, run_id=uuid.uuid4().hex)
    return pending


# ---------------------------------------------------------------- flight files


def new_feed_rows(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """Flight records of feed files not loaded yet, tagged with their file name.

    A file delivered twice is one file: each (file, line number) is read once.
    Loaded names come from the landed table's ``source_file`` values.
    """
    # Drop loaded files first (one row per file name on the small side), so only new
    # files' lines reach the de-duplicating shuffle.
    loaded = landed.select("source_file").distinct()
    fresh = feed.join(loaded, "source_file", "left_anti")
    lines = fresh.groupBy("source_file", "line_no").agg(F.min("line").alias("line"))
    return feedlib.parse_feed(lines).select(*feedlib.LANDED_COLUMNS)


def incremental_flight_ingest(spark, root: str) -> DataFrame:
    """The records that an incremental load of the feed appends to the landed flights."""
    return new_feed_rows(tables.flight_records(spark, root), tables.flight_feed(spark, root))


INCREMENTAL_FLIGHT_INGEST_SQL = f"""
WITH feed AS (
  SELECT source_file, line_no, min(line) AS line FROM flight_feed
  WHERE source_file NOT IN (SELECT DISTINCT source_file FROM flight_records)
  GROUP BY source_file, line_no),
{_feed_json_cte('feed')}
SELECT {FEED_FIELDS_SQL}, source_file FROM objs
"""


def ingest_feed_into(spark: SparkSession, feed: DataFrame, landed_path: str, quarantine_path: str) -> int:
    """Append new feed files to the landed table and their unreadable lines to quarantine.

    Loaded file names are kept in a manifest beside the table (``<landed>_files``,
    one row per file), so a run reads those names instead of scanning the file
    column of the whole landed table; the first run builds the manifest from the
    table.  The names of the files about to load (a short list) are checked against
    the landed table with a pushed-down ``IN`` filter, so files landed by a run that
    died before updating the manifest are recorded, not loaded twice.  Returns the
    number of rows appended; a repeated run appends nothing.
    """
    manifest = f"{landed_path.rstrip('/')}_files"
    loaded = writers.read_parquet_or_none(spark, manifest)
    if loaded is None:
        spark.read.parquet(landed_path).select("source_file").distinct().write.parquet(manifest)
        loaded = spark.read.parquet(manifest)
    candidates = [r[0] for r in feed.select("source_file").distinct().join(loaded, "source_file", "left_anti").collect()]
    if not candidates:
        return 0
    landed = spark.read.parquet(landed_path)
    recovered = [r[0] for r in landed.where(F.col("source_file").isin(candidates)).select("source_file").distinct().collect()]
    if recovered:
        writers.append_parquet(spark.createDataFrame([(n,) for n in recovered], "source_file string"), manifest)
    new_names = sorted(set(candidates) - set(recovered))
    if not new_names:
        return 0
    fresh_files = feed.where(F.col("source_file").isin(new_names))
    lines = fresh_files.groupBy("source_file", "line_no").agg(F.min("line").alias("line"))
    rows = feedlib.parse_feed(lines).select(*feedlib.LANDED_COLUMNS).checkpoint(eager=True)
    # One folder per file, so that a run repeated after a stop replaces these lines.
    writers.overwrite_partitions(feedlib.feed_quarantine(lines), quarantine_path, ["source_file"])
    writers.append_parquet(rows, landed_path)
    writers.append_parquet(spark.createDataFrame([(n,) for n in new_names], "source_file string"), manifest)
    return rows.count()


def registry_snapshot_date(c="source_file"):
    """Date of a registry snapshot file ``registry_<yyyymmdd>_<hhmmss>.csv``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.regexp_extract(col, r"registry_([0-9]{8})_", 1), "yyyyMMdd")


def registry_incremental_ingest(spark, root: str, loaded_through: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Cleaned rows of the registry snapshots newer than ``loaded_through``."""
    r = tables.airline_registry(spark, root)
    newer = r.where(~(F.coalesce(registry_snapshot_date() <= F.lit(loaded_through), F.lit(False))))
    return clean_registry(newer)


REGISTRY_INCREMENTAL_INGEST_SQL = f"""
SELECT * FROM ({CLEAN_REGISTRY_SELECT})
WHERE coalesce(CAST(try_strptime(regexp_extract(source_file, 'registry_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE)
               <= DATE '2020-12-31', false) = false
"""


def ingest_registry_into(spark: SparkSession, registry: DataFrame, silver_path: str) -> int:
    """Append the snapshots newer than the newest one already in the silver airline table."""
    current = writers.read_parquet_or_none(spark, silver_path)
    fresh = clean_registry(registry)
    if current is not None:
        fresh = fresh.join(current.select("source_file").distinct(), "source_file", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    writers.append_parquet(fresh, silver_path)
    return fresh.count()


# ---------------------------------------------------------------- periods and upserts


def month_to_load(run_date: dt.date) -> dt.date:
    """First day of the month that a run on ``run_date`` loads: that of the day before."""
    return (run_date - dt.timedelta(days=1)).replace(day=1)


def load_period(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Cleaned records of the month of the day before ``run_date``, with ``period`` = ``yyyyM``.

    The month is also applied as a prefix filter on the raw text, which Parquet can
    push into the scan to skip row groups of other months.
    """
    month = month_to_load(run_date)
    rows = df.where(F.col("partida_prevista").startswith(month.strftime("%Y-%m-")))
    return by_period(rows)


def by_period(flights: DataFrame) -> DataFrame:
    """Cleaned records with the ``period`` (``yyyyM``) of their scheduled departure.

    Records without a valid one belong to no period and are left out.
    """
    clean = clean_flight_times(flights).where(F.col("partida_prevista").isNotNull())
    return clean.withColumn("period", period_text("partida_prevista"))


def monthly_period_load(spark, root: str, run_date: dt.date = dt.date(2021, 7, 1)) -> DataFrame:
    """The flight records loaded into the partition of the month before ``run_date``."""
    return load_period(tables.flight_records(spark, root), run_date)


MONTHLY_PERIOD_LOAD_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_empresa_aerea, numero_voo, codigo_autorizacao, codigo_tipo_linha, icao_aerodromo_origem,
       icao_aerodromo_destino, sd AS partida_prevista, ad AS partida_real, sa AS chegada_prevista,
       aa AS chegada_real, situacao_voo, codigo_justificativa, source_file, '20216' AS period
FROM ft WHERE year(sd) = 2021 AND month(sd) = 6
"""


def load_period_into(df: DataFrame, run_date: dt.date, target: str) -> None:
    """Write the month's rows under ``period=yyyyM``, replacing only that partition.

    A month without rows ends up as an empty partition.
    """
    rows, month = load_period(df, run_date), month_to_load(run_date)
    if rows.isEmpty():
        rows.drop("period").limit(0).write.mode("overwrite").parquet(f"{target}/period={month.year}{month.month}")
    else:
        writers.overwrite_partitions(rows, target, ["period"])


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """The table of monthly partitions at ``path``, with ``period`` as text."""
    found = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    return spark.read.schema(found.add("period", "string")).parquet(path)


FLIGHT_KEY = ("icao_empresa_aerea", "numero_voo", "icao_aerodromo_origem", "partida_prevista")
# Which delivery of a flight wins: the latest file, then the most complete texts.
FLIGHT_VERSION_ORDER = (
    "source_file",
    "chegada_real",
    "partida_real",
    "situacao_voo",
    "codigo_justificativa",
    "chegada_prevista",
    "icao_aerodromo_destino",
    "codigo_tipo_linha",
    "codigo_autorizacao",
)


def current_flights(records: DataFrame) -> DataFrame:
    """One row per flight key, the one from the latest delivery (see ``FLIGHT_VERSION_ORDER``).

    Rows are dealt by flight first.  Most flights come once or twice, so to choose among the rows
    of each file part before that would sort them all for little, in tasks as large as the part.
    """
    keyed = records.where(F.col(FLIGHT_KEY[0]).isNotNull())
    for k in FLIGHT_KEY[1:]:
        keyed = keyed.where(F.col(k).isNotNull())
    keyed = keyed.repartition(*FLIGHT_KEY)
    return latest_per_key(keyed, list(FLIGHT_KEY), list(FLIGHT_VERSION_ORDER)).select(*records.columns)


def flight_record_upsert(spark, root: str) -> DataFrame:
    """The current-state flight table: one row per flight, from its latest delivered file."""
    return current_flights(tables.flight_records(spark, root))


FLIGHT_RECORD_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY icao_empresa_aerea, numero_voo, icao_aerodromo_origem, partida_prevista
      ORDER BY source_file DESC NULLS LAST, chegada_real DESC NULLS LAST, partida_real DESC NULLS LAST,
               situacao_voo DESC NULLS LAST, codigo_justificativa DESC NULLS LAST,
               chegada_prevista DESC NULLS LAST, icao_aerodromo_destino DESC NULLS LAST,
               codigo_tipo_linha DESC NULLS LAST, codigo_autorizacao DESC NULLS LAST) AS rn
  FROM flight_records
  WHERE icao_empresa_aerea IS NOT NULL AND numero_voo IS NOT NULL AND icao_aerodromo_origem IS NOT NULL
    AND partida_prevista IS NOT NULL)
WHERE rn = 1
"""


def upsert_flights_into(spark: SparkSession, incoming: DataFrame, current_path: str) -> None:
    """Merge ``incoming`` records into the current-state table at ``current_path``."""
    current = writers.read_current(spark, current_path)
    both = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    writers.replace_table(current_flights(both), current_path)
