"""What a delivery of flight files changes: months, each airport's leading airline, earlier records.

A delivery is the records of feed files that are not landed yet.  Its flights may belong to any
earlier month or year, so the jobs here find what they touch and bring exactly that up to date.
:func:`land_delivery` does so for the tables of a lake folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.codes import airline_names
from aerolake.plans import duckdb_sql as q
from aerolake.plans.common import airport_legs, known_airports, registry_airlines
from aerolake.plans.incremental import FLIGHT_KEY, by_period, incremental_flight_ingest, new_feed_rows
from aerolake.plans.reports import _MOVES_BY_NAME, with_airport_names
from aerolake.plans.silver import FEED_FIELDS_SQL, _feed_json_cte
from aerolake.sources import feed as feedlib
from aerolake.sources import tables, writers

# ---------------------------------------------------------------- monthly partitions


def backfill(landed: DataFrame, new: DataFrame) -> DataFrame:
    """Every record of the months that ``new`` records belong to, cleaned, with its ``period``."""
    touched = by_period(new).select("period").distinct()
    return by_period(landed.unionByName(new)).join(touched, "period", "left_semi")


def late_period_backfill(spark, root: str) -> DataFrame:
    """Whole contents of each monthly partition that the feed's new files add records to.

    Late records belong to months loaded long ago.  Each touched month comes out as a monthly
    load of it would give once the new records are landed; other months are not part of it.
    """
    landed = tables.flight_records(spark, root)
    return backfill(landed, incremental_flight_ingest(spark, root)).select(*feedlib.LANDED_COLUMNS, "period")


_NEW_ROWS_CTE = f"""
feed AS (
  SELECT source_file, line_no, min(line) AS line FROM flight_feed
  WHERE source_file NOT IN (SELECT DISTINCT source_file FROM flight_records)
  GROUP BY source_file, line_no),
{_feed_json_cte('feed')},
new_rows AS (SELECT {FEED_FIELDS_SQL}, source_file FROM objs)"""

LATE_PERIOD_BACKFILL_SQL = f"""
WITH {_NEW_ROWS_CTE},
ft AS (
  SELECT *, {q.ts('partida_prevista')} AS sd FROM (
    SELECT *, false AS is_new FROM flight_records UNION ALL BY NAME SELECT *, true AS is_new FROM new_rows)),
periods AS (SELECT *, concat(year(sd), month(sd)) AS period FROM ft WHERE sd IS NOT NULL)
SELECT icao_empresa_aerea, numero_voo, codigo_autorizacao, codigo_tipo_linha, icao_aerodromo_origem,
       icao_aerodromo_destino, sd AS partida_prevista, {q.ts('partida_real')} AS partida_real,
       {q.ts('chegada_prevista')} AS chegada_prevista, {q.ts('chegada_real')} AS chegada_real,
       situacao_voo, codigo_justificativa, source_file, period
FROM periods WHERE period IN (SELECT period FROM periods WHERE is_new)
"""


# ---------------------------------------------------------------- leading airline of the year

LEADER_KEY = ["airport", "year"]


def movement_counts(flights: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Departures and arrivals per airport, calendar year and carrier code (and columns ``by``).

    Such counts add up, so those of a new file can join those of all earlier ones.
    """
    legs = airport_legs(flights, list(by)).withColumn("year", F.year("at"))
    return legs.groupBy(*by, *LEADER_KEY, "carrier").agg(
        F.sum("is_dep").alias("departures"), F.sum("is_arr").alias("arrivals")
    )


def leaders(counts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airport and year the registered airline with the most movements, ties to the smaller name.

    All steps are mergeable aggregates, so a hub airport never meets in one task.
    """
    named = counts.join(airlines, counts.carrier == airlines.icao).groupBy(*LEADER_KEY, "legal_name")
    sums = named.agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    movements = F.col("departures") + F.col("arrivals")
    best = F.min(F.struct((-movements).alias("order"), "legal_name", "departures", "arrivals", movements.alias("movements")))
    return sums.groupBy(*LEADER_KEY).agg(best.alias("best")).select(
        *LEADER_KEY, *[f"best.{c}" for c in ("legal_name", "departures", "arrivals", "movements")]
    )


def touched_leaders(counts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airports and years in which ``counts`` hold a movement of a registered airline."""
    return counts.join(airlines, counts.carrier == airlines.icao, "left_semi").select(*LEADER_KEY).distinct()


def delivery_report_refresh(spark, root: str) -> DataFrame:
    """Leading airline per airport and year, wherever the feed's new files add movements.

    Beside the refreshed row stands what the report said before the delivery, NULL where it
    had no row.  Only airports and years with new movements are ranked again.
    """
    airlines = registry_airlines(spark, root)
    new = movement_counts(incremental_flight_ingest(spark, root))
    touched = touched_leaders(new, airlines)
    before = movement_counts(tables.flight_records(spark, root)).join(touched, LEADER_KEY, "left_semi")
    after = leaders(before.unionByName(new), airlines).join(touched, LEADER_KEY, "left_semi")
    previous = leaders(before, airlines).select(
        *LEADER_KEY, F.col("legal_name").alias("previous_legal_name"), F.col("movements").alias("previous_movements")
    )
    return with_airport_names(spark, root, after.join(previous, LEADER_KEY, "left")).select(
        "airport_name", *LEADER_KEY, "legal_name", "departures", "arrivals", "movements", "previous_legal_name",
        "previous_movements",
    )


_YEAR_MOVES = _MOVES_BY_NAME.format(
    dep=q.ts("partida_real"), arr=q.ts("chegada_real"), year_col="CAST(year(l.t) AS INTEGER) AS year,"
)


def _leaders_sql(flights: str, name: str) -> str:
    """CTEs with the legs (``<name>_legs``) and leaders (``<name>``) of a relation of flights."""
    moves = _YEAR_MOVES.replace("flight_records", flights).replace("legs AS", f"{name}_legs AS")
    moves = moves.replace("FROM legs l", f"FROM {name}_legs l").replace("moves AS", f"{name}_moves AS")
    return f"""{moves},
{name} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airport, year ORDER BY movements DESC, legal_name) AS rn
                 FROM {name}_moves) WHERE rn = 1)"""


DELIVERY_REPORT_REFRESH_SQL = f"""
WITH {q.AIRLINES_CTE}, {q.REPLIES_CTE}, {q.KNOWN_CTE}, {_NEW_ROWS_CTE},
all_rows AS (SELECT * FROM flight_records UNION ALL BY NAME SELECT * FROM new_rows),
{_leaders_sql('flight_records', 'old')},
{_leaders_sql('new_rows', 'new')},
{_leaders_sql('all_rows', 'now')}
SELECT k.name AS airport_name, n.airport, n.year, n.legal_name, n.departures, n.arrivals, n.movements,
       o.legal_name AS previous_legal_name, o.movements AS previous_movements
FROM now n JOIN new USING (airport, year) LEFT JOIN old o USING (airport, year) LEFT JOIN known k ON k.icao = n.airport
"""


# ---------------------------------------------------------------- corrections

# The fields that a later delivery of a flight may correct, in the order that decides between
# the rows of one flight in one file.
CORRECTED_FIELDS = (
    "chegada_real", "partida_real", "situacao_voo", "codigo_justificativa", "chegada_prevista", "icao_aerodromo_destino",
    "codigo_tipo_linha", "codigo_autorizacao",
)


def flight_corrections(spark, root: str) -> DataFrame:
    """What changed when a flight was delivered again: one row per field that differs.

    Each file's version of a flight (its greatest row) is compared with that of the file
    before; empty texts count as NULL.  Flights with a missing key field cannot be followed.
    """
    flights = tables.flight_records(spark, root).dropna(subset=list(FLIGHT_KEY))
    # Dealt by flight at once, so that both the choice per file and the comparison stay in place.
    per_file = flights.repartition(*FLIGHT_KEY).groupBy(*FLIGHT_KEY, "source_file")
    version = per_file.agg(F.max(F.struct(*CORRECTED_FIELDS)).alias("now"))
    by_flight = Window.partitionBy(*FLIGHT_KEY).orderBy("source_file")
    pairs = version.select(
        "*", F.lag("source_file").over(by_flight).alias("previous_file"), F.lag("now").over(by_flight).alias("before")
    ).where(F.col("previous_file").isNotNull() & ~F.col("before").eqNullSafe(F.col("now")))
    text = lambda row, field: F.nullif(F.col(f"{row}.{field}"), F.lit(""))
    fields = [
        F.struct(F.lit(f).alias("column_name"), text("before", f).alias("old_value"), text("now", f).alias("new_value"))
        for f in CORRECTED_FIELDS
    ]
    changes = pairs.select(*FLIGHT_KEY, "source_file", "previous_file", F.explode(F.array(*fields)).alias("c"))
    return changes.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        *FLIGHT_KEY, "source_file", "c.column_name", "previous_file", "c.old_value", "c.new_value"
    )


_KEY_SQL = ", ".join(FLIGHT_KEY)
_CHANGES_SQL = " UNION ALL ".join(
    f"SELECT {_KEY_SQL}, source_file, '{f}' AS column_name, lag(source_file) OVER w AS previous_file, "
    f"lag(nullif({f}, '')) OVER w AS old_value, nullif({f}, '') AS new_value FROM versions "
    f"WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY source_file)"
    for f in CORRECTED_FIELDS
)

FLIGHT_CORRECTIONS_SQL = f"""
WITH versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {_KEY_SQL}, source_file ORDER BY {', '.join(f'{f} DESC NULLS LAST' for f in CORRECTED_FIELDS)}) AS rn
    FROM flight_records WHERE {' AND '.join(f'{k} IS NOT NULL' for k in FLIGHT_KEY)})
  WHERE rn = 1)
SELECT * FROM ({_CHANGES_SQL}) WHERE previous_file IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


# ---------------------------------------------------------------- the tables of a lake


def landed_flights(spark: SparkSession, base: DataFrame, lake: str) -> DataFrame:
    """The landed records ``base`` together with those of the files that this lake has landed."""
    own = writers.read_parquet_or_none(spark, f"{lake}/bronze/delivered_flights")
    return base if own is None else base.unionByName(own.select(*base.columns))


def land_delivery(
    spark: SparkSession, base: DataFrame, feed: DataFrame, registry: DataFrame, service: DataFrame, lake: str
) -> DataFrame:
    """Land the feed's new files in ``lake`` and refresh what they touch; return their records.

    In this order: monthly partitions, movement counts and the report of leading airlines,
    unreadable lines, and last the records themselves.  Files count as new until their records
    are landed, and every step replaces its own earlier output, so a run repeated after a stop
    completes it, and one without new files changes nothing.
    """
    landed = landed_flights(spark, base, lake)
    # Stored first: every later step reads the delivery, and the last one changes what is new.
    writers.replace_table(new_feed_rows(landed, feed), f"{lake}/bronze/incoming")
    new = writers.read_current(spark, f"{lake}/bronze/incoming")
    if not new.isEmpty():
        writers.overwrite_partitions(backfill(landed, new).hint("rebalance", "period"), f"{lake}/silver/flights_by_period", ["period"])
    refresh_leaders(spark, landed.unionByName(new), new, airline_names(registry), service, lake)
    unread = feed.join(landed.select("source_file").distinct(), "source_file", "left_anti")
    writers.overwrite_partitions(feedlib.feed_quarantine(unread), f"{lake}/bronze/quarantine", ["source_file"])
    if not new.isEmpty():
        writers.overwrite_partitions(new.hint("rebalance", "source_file"), f"{lake}/bronze/delivered_flights", ["source_file"])
    return new


def refresh_leaders(
    spark: SparkSession, landed: DataFrame, new: DataFrame, airlines: DataFrame, service: DataFrame, lake: str
) -> None:
    """Bring ``gold/leading_airlines`` up to date after ``new`` records joined ``landed``.

    ``gold/movement_counts`` keeps the counts of each file in its own partition, so only files
    without counts are read.  Ranked again are the airports and years with new movements, and
    those of carriers whose registered name has changed since; all other rows stay.
    """
    counts_path = f"{lake}/gold/movement_counts"
    counted = writers.read_parquet_or_none(spark, counts_path)
    uncounted = landed if counted is None else new
    if not uncounted.isEmpty():
        fresh = movement_counts(uncounted, by=("source_file",)).hint("rebalance", "source_file")
        writers.overwrite_partitions(fresh, counts_path, ["source_file"])
    counts = writers.read_parquet_or_none(spark, counts_path)
    if counts is None:
        return
    published = writers.read_current(spark, f"{lake}/gold/leading_airlines")
    known = writers.read_current(spark, f"{lake}/gold/airline_names")
    if published is None or known is None:
        ranked = leaders(counts, airlines)
    else:
        renamed = airlines.exceptAll(known).unionByName(known.exceptAll(airlines)).select("icao").distinct()
        touched = touched_leaders(movement_counts(new), airlines).unionByName(touched_leaders(counts, renamed)).distinct()
        again = leaders(counts.join(touched, LEADER_KEY, "left_semi"), airlines)
        ranked = published.drop("airport_name").join(touched, LEADER_KEY, "left_anti").unionByName(again)
    names = known_airports(service).select(F.col("icao").alias("airport"), F.col("name").alias("airport_name"))
    writers.replace_table(ranked.join(names, "airport", "left"), f"{lake}/gold/leading_airlines")
    writers.replace_table(airlines, f"{lake}/gold/airline_names")


# ---------------------------------------------------------------- unusual values

CODED = (
    "icao_empresa_aerea", "codigo_autorizacao", "codigo_tipo_linha", "icao_aerodromo_origem",
    "icao_aerodromo_destino", "situacao_voo", "codigo_justificativa",
)


def _value_counts(flights: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per coded column and value (and columns ``by``); NULL is a value."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CODED])
    return flights.select(*by, F.inline(values)).groupBy(*by, "column_name", "value").agg(F.count("*").alias("rows"))


def drift(landed: DataFrame, new: DataFrame) -> DataFrame:
    """How far the codes in each file of ``new`` differ from those landed, per file and coded column.

    ``shift`` is the share of rows that would need another value for equal shares: 0 for the same
    mix of values, 1 for none in common, NULL when nothing is landed.  Both sides are counted per
    value first, so that only counts are joined.
    """
    known = _value_counts(landed).withColumnRenamed("rows", "known_rows").withColumnRenamed("value", "known")
    totals = known.groupBy("column_name").agg(F.sum("known_rows").alias("landed_rows"))
    counts = _value_counts(new, ("source_file",)).withColumn(
        "file_rows", F.sum("rows").over(Window.partitionBy("source_file", "column_name"))
    )
    same = (counts["column_name"] == known["column_name"]) & counts["value"].eqNullSafe(known["known"])
    compared = counts.join(known.withColumn("seen", F.lit(True)), same, "left").drop(known["column_name"])
    compared = compared.join(totals, "column_name", "left")
    unseen = F.col("seen").isNull() & F.col("value").isNotNull()
    in_common = F.least(F.col("rows") / F.col("file_rows"), F.coalesce("known_rows", F.lit(0)) / F.col("landed_rows"))
    return compared.groupBy("source_file", "column_name").agg(
        F.max("file_rows").alias("file_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_rows"),
        F.count_if(unseen).alias("unseen_values"),
        F.sum(F.when(unseen, F.col("rows")).otherwise(0)).alias("unseen_rows"),
        # Sums of shares may pass 1 by a rounding error.
        F.when(F.max("landed_rows").isNotNull(), F.greatest(F.lit(0.0), 1 - F.sum(in_common))).alias("shift"),
    )


def delivery_drift(spark, root: str) -> DataFrame:
    """Changed codes and shifted values in each new delivery file, to see before it is landed."""
    return drift(tables.flight_records(spark, root), incremental_flight_ingest(spark, root))


DELIVERY_DRIFT_SQL = f"""
WITH {_NEW_ROWS_CTE},
landed AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM flight_records" for c in CODED)}),
fresh AS ({" UNION ALL ".join(f"SELECT source_file, '{c}' AS column_name, {c} AS value FROM new_rows" for c in CODED)}),
files AS (SELECT source_file, column_name, count(*) AS file_rows, count(*) - count(value) AS null_rows FROM fresh GROUP BY 1, 2),
either AS (
  SELECT DISTINCT f.source_file, f.column_name, v.value FROM files f
  JOIN (SELECT column_name, value FROM landed UNION SELECT column_name, value FROM fresh) v USING (column_name)),
shares AS (
  SELECT e.*, (SELECT count(*) FROM fresh n WHERE n.source_file = e.source_file AND n.column_name = e.column_name
                 AND n.value IS NOT DISTINCT FROM e.value) AS new_n,
         (SELECT count(*) FROM landed l WHERE l.column_name = e.column_name AND l.value IS NOT DISTINCT FROM e.value) AS old_n
  FROM either e)
SELECT source_file, column_name, file_rows, null_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND new_n > 0 AND old_n = 0) AS unseen_values,
       CAST(coalesce(sum(new_n) FILTER (WHERE value IS NOT NULL AND old_n = 0), 0) AS BIGINT) AS unseen_rows,
       sum(abs(new_n / file_rows - old_n / (SELECT count(*) FROM flight_records))) / 2 AS shift
FROM shares JOIN files USING (source_file, column_name) GROUP BY ALL
"""
