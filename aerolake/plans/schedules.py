"""What single flight records tell about an airline's schedule: timetable, fleet in the air, usual airports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.timeparse import epoch_seconds, flight_time, month_text
from aerolake.plans import duckdb_sql as q
from aerolake.plans.common import known_airports
from aerolake.plans.incremental import FLIGHT_RECORD_UPSERT_SQL, current_flights
from aerolake.sources import tables, writers

# ---------------------------------------------------------------- timetable

SERVICE = ["carrier", "flight_number", "origin", "destination", "dep_time", "arr_time"]


def timetable(flights: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Periods of operation of each service, with the weekdays flown.

    A service is a flight number between two airports at fixed scheduled times.  A period ends
    where the next date is more than ``max_gap_days`` away.  Flights without a valid scheduled
    time, number, carrier or airport belong to no service; repeated ones count once.
    """
    dep, arr = flight_time("partida_prevista"), flight_time("chegada_prevista")
    clock = lambda text: F.substring(text, 12, 5)
    dates = flights.where(dep.isNotNull() & arr.isNotNull()).select(
        F.col("icao_empresa_aerea").alias("carrier"), F.col("numero_voo").alias("flight_number"),
        F.col("icao_aerodromo_origem").alias("origin"), F.col("icao_aerodromo_destino").alias("destination"),
        clock("partida_prevista").alias("dep_time"), clock("chegada_prevista").alias("arr_time"), F.to_date(dep).alias("date"),
    )
    # Dealt by service once; all later steps keep to that.
    dates = dates.dropna().repartition(*SERVICE).distinct()
    by_date = Window.partitionBy(*SERVICE).orderBy("date")
    starts = F.coalesce(F.date_diff("date", F.lag("date").over(by_date)) > max_gap_days, F.lit(True))
    periods = dates.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(by_date))
    weekday = (F.weekday("date") + 1).cast("string")
    return periods.groupBy(*SERVICE, "period").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days_flown"),
        F.array_join(F.sort_array(F.collect_set(weekday)), "").alias("weekdays"),
    ).drop("period")


def flight_timetable(spark, root: str) -> DataFrame:
    """The airlines' timetable, rebuilt from their single flights."""
    return timetable(tables.flight_records(spark, root))


FLIGHT_TIMETABLE_SQL = f"""
WITH {q.FLIGHTS_TS_CTE},
dates AS (
  SELECT DISTINCT icao_empresa_aerea AS carrier, numero_voo AS flight_number, icao_aerodromo_origem AS origin,
         icao_aerodromo_destino AS destination, strftime(sd, '%H:%M') AS dep_time, strftime(sa, '%H:%M') AS arr_time,
         CAST(sd AS DATE) AS date
  FROM ft WHERE sd IS NOT NULL AND sa IS NOT NULL AND icao_empresa_aerea IS NOT NULL AND numero_voo IS NOT NULL
    AND icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL),
firsts AS (
  SELECT * FROM dates d WHERE NOT EXISTS (
    SELECT 1 FROM dates e WHERE {' AND '.join(f'e.{c} = d.{c}' for c in SERVICE)} AND e.date < d.date AND e.date >= d.date - 7)),
placed AS (
  SELECT d.*, (SELECT max(f.date) FROM firsts f WHERE {' AND '.join(f'f.{c} = d.{c}' for c in SERVICE)} AND f.date <= d.date) AS first_date
  FROM dates d)
SELECT {', '.join(SERVICE)}, first_date, max(date) AS last_date, count(*) AS days_flown,
       string_agg(DISTINCT CAST(isodow(date) AS VARCHAR), '' ORDER BY CAST(isodow(date) AS VARCHAR)) AS weekdays
FROM placed GROUP BY {', '.join(SERVICE)}, first_date
"""


# ---------------------------------------------------------------- aircraft in the air


def aircraft_in_air(flights: DataFrame, max_hours: int = 24) -> DataFrame:
    """Most flights that each carrier had in the air at once in every month, and when first.

    A flight is in the air from its actual departure until just before its actual arrival.  Those that
    arrive no later than they depart, or over ``max_hours`` after it, carry a wrong date and do not count.

    Flights are counted day by day, those begun earlier from midnight on, so no task gets more than
    a carrier's flights of one day.
    """
    dep, arr = flight_time("partida_real"), flight_time("chegada_real")
    flown = flights.select(F.col("icao_empresa_aerea").alias("carrier"), dep.alias("dep"), arr.alias("arr"))
    seconds = epoch_seconds("arr") - epoch_seconds("dep")
    flown = flown.where((seconds > 0) & (seconds <= max_hours * 3600))
    midnight = lambda date: date.cast("timestamp_ntz")
    last = F.to_date("arr")
    last = F.when(F.col("arr") == midnight(last), F.date_sub(last, 1)).otherwise(last)
    days = flown.select("*", F.explode(F.sequence(F.to_date("dep"), last)).alias("day"))
    up = F.struct(F.greatest("dep", midnight(F.col("day"))).alias("at"), F.lit(1).alias("change"))
    down = F.struct(F.col("arr").alias("at"), F.lit(-1).alias("change"))
    events = days.select("carrier", "day", F.inline(F.array(up, down))).where(F.to_date("at") == F.col("day"))
    # Flights that leave and land at the same second count together: a day has no more rows than seconds.
    events = events.groupBy("carrier", "day", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("carrier", "day").orderBy("at")
    counted = events.withColumn("aircraft", F.sum("change").over(so_far))
    return counted.groupBy("carrier", month_text("day").alias("month")).agg(
        F.max("aircraft").alias("aircraft"), F.min_by("at", F.struct(-F.col("aircraft"), "at")).alias("peak_time")
    )


def peak_aircraft_in_air(spark, root: str) -> DataFrame:
    """The least fleet that each airline must have had, month by month."""
    return aircraft_in_air(current_flights(tables.flight_records(spark, root)))


PEAK_AIRCRAFT_IN_AIR_SQL = f"""
WITH flown AS (
  SELECT icao_empresa_aerea AS carrier, {q.ts('partida_real')} AS dep, {q.ts('chegada_real')} AS arr FROM ({FLIGHT_RECORD_UPSERT_SQL})),
kept AS (SELECT * FROM flown WHERE arr > dep AND arr <= dep + INTERVAL 24 HOUR),
instants AS (
  SELECT carrier, dep AS instant FROM kept
  UNION SELECT carrier, date_trunc('month', arr) FROM kept WHERE date_trunc('month', arr) > dep AND date_trunc('month', arr) < arr),
counted AS (
  SELECT i.carrier, i.instant, count(*) AS aircraft FROM instants i JOIN kept k ON k.carrier = i.carrier AND k.dep <= i.instant AND i.instant < k.arr
  GROUP BY 1, 2)
SELECT carrier, strftime(instant, '%Y-%m') AS month, aircraft, instant AS peak_time
FROM counted QUALIFY row_number() OVER (PARTITION BY carrier, strftime(instant, '%Y-%m') ORDER BY aircraft DESC, instant) = 1
"""


# ---------------------------------------------------------------- usual airports

NUMBER = ["icao_empresa_aerea", "numero_voo"]
ENDS = {"icao_aerodromo_origem": "new_origin", "icao_aerodromo_destino": "new_destination"}


def usual_airports(flights: DataFrame, known: DataFrame, end: str, min_share: float) -> DataFrame:
    """Per flight number the known code that at least ``min_share`` of its non-null ``end`` codes are."""
    counts = flights.dropna(subset=[*NUMBER, end]).groupBy(*NUMBER, end).count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*NUMBER))
    usual = counts.withColumn("share", share).where(F.col("share") >= min_share)
    return usual.join(known.withColumnRenamed("code", end), end, "left_semi").select(*NUMBER, F.col(end).alias(f"usual_{end}"))


def _with_known(flights: DataFrame, known: DataFrame) -> DataFrame:
    """``flights`` and, for each end, whether its code is known."""
    for end in ENDS:
        flights = flights.join(known.select(F.col("code").alias(end), F.lit(True).alias(f"known_{end}")), end, "left")
    return flights


def _all_known() -> Column:
    return F.col("known_icao_aerodromo_origem").isNotNull() & F.col("known_icao_aerodromo_destino").isNotNull()


def repaired_codes(flights: DataFrame, service: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Flights with a missing or unknown airport code, with ``new_origin`` and ``new_destination``.

    A code is known if the airport service finds it.  Others give way to the usual airport of the
    flight number, or stay where there is none.  Only these flights are shuffled.
    """
    if not 0.5 < min_share <= 1:
        raise ValueError("min_share must be over 0.5, so that one airport at most is usual")
    known = known_airports(service).select(F.col("icao").alias("code")).distinct()
    broken = _with_known(flights, known).where(~_all_known())
    for end, new in ENDS.items():
        broken = broken.join(usual_airports(flights, known, end, min_share), NUMBER, "left")
        broken = broken.withColumn(new, F.when(F.col(f"known_{end}"), F.col(end)).otherwise(F.coalesce(f"usual_{end}", end)))
    return broken.select(*flights.columns, *ENDS.values())


def airport_code_repair(spark, root: str, min_share: float = 0.9) -> DataFrame:
    """Flight records whose missing or mistyped airport codes the flight number's usual route tells."""
    rows = repaired_codes(tables.flight_records(spark, root), tables.airport_service(spark, root), min_share)
    stays = F.lit(True)
    for end, new in ENDS.items():
        stays = stays & F.col(end).eqNullSafe(F.col(new))
    return rows.where(~stays).select(
        F.col("icao_empresa_aerea").alias("carrier"), F.col("numero_voo").alias("flight_number"),
        F.col("partida_prevista").alias("sched_dep"), "source_file", F.col("icao_aerodromo_origem").alias("origin"),
        F.col("icao_aerodromo_destino").alias("destination"), *ENDS.values(),
    )


def _usual_sql(end: str) -> str:
    return f"""(
  SELECT icao_empresa_aerea, numero_voo, {end} AS code
  FROM flight_records f JOIN (
    SELECT icao_empresa_aerea, numero_voo, count({end}) AS total FROM flight_records GROUP BY 1, 2) t USING (icao_empresa_aerea, numero_voo)
  WHERE {end} IN (SELECT icao FROM known) GROUP BY 1, 2, 3, total HAVING count(*) / total >= 0.9)"""


AIRPORT_CODE_REPAIR_SQL = f"""
WITH {q.REPLIES_CTE}, {q.KNOWN_CTE},
repaired AS (
  SELECT f.*, CASE WHEN icao_aerodromo_origem IN (SELECT icao FROM known) THEN icao_aerodromo_origem
                   ELSE coalesce(o.code, icao_aerodromo_origem) END AS new_origin,
         CASE WHEN icao_aerodromo_destino IN (SELECT icao FROM known) THEN icao_aerodromo_destino
              ELSE coalesce(d.code, icao_aerodromo_destino) END AS new_destination
  FROM flight_records f
  LEFT JOIN {_usual_sql('icao_aerodromo_origem')} o USING (icao_empresa_aerea, numero_voo)
  LEFT JOIN {_usual_sql('icao_aerodromo_destino')} d USING (icao_empresa_aerea, numero_voo))
SELECT icao_empresa_aerea AS carrier, numero_voo AS flight_number, partida_prevista AS sched_dep, source_file,
       icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination, new_origin, new_destination
FROM repaired
WHERE new_origin IS DISTINCT FROM icao_aerodromo_origem OR new_destination IS DISTINCT FROM icao_aerodromo_destino
"""


def repair_into(spark: SparkSession, root: str, target: str, min_share: float = 0.9) -> None:
    """Write every landed flight record, with repaired codes where there are any, as the table at ``target``.

    The landed table stays as it was delivered.  See :func:`aerolake.sources.writers.replace_table`.
    """
    flights, service = tables.flight_records(spark, root), tables.airport_service(spark, root)
    known = known_airports(service).select(F.col("icao").alias("code")).distinct()
    sound = _with_known(flights, known).where(_all_known()).select(*flights.columns)
    mended = repaired_codes(flights, service, min_share).withColumns({end: F.col(new) for end, new in ENDS.items()})
    writers.replace_table(sound.unionByName(mended.select(*flights.columns)), target)
