"""The airport network: components, reachability, importance and connections.

Edges are aggregated from the flight records first (one row per airport pair), so
the iterative algorithms run over the route network, whose size is bounded by the
number of airport pairs, never over individual flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timeparse import epoch_seconds, flight_time
from aerolake.operators import graph
from aerolake.plans import duckdb_sql as q
from aerolake.sources import tables

def _operated_links(spark, root: str) -> DataFrame:
    """(o, d, w): operated flight records per directed airport pair (non-null codes)."""
    f = tables.flight_records(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull()
        & F.col("icao_aerodromo_destino").isNotNull()
        & flight_time("partida_real").isNotNull()
    )
    return f.groupBy(F.col("icao_aerodromo_origem").alias("o"), F.col("icao_aerodromo_destino").alias("d")).agg(
        F.count(F.lit(1)).alias("w")
    )


def airport_components(spark, root: str) -> DataFrame:
    """Airports grouped into networks connected by operated flights, direction ignored."""
    links = _operated_links(spark, root)
    nodes = links.select(F.col("o").alias("id")).unionByName(links.select(F.col("d").alias("id"))).distinct()
    comp = graph.connected_components(nodes, links.select(F.col("o").alias("a"), F.col("d").alias("b")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("icao"), "component", "component_size")


_LINKS_CTE = f"""{q.FLIGHTS_TS_CTE},
links AS (SELECT icao_aerodromo_origem AS o, icao_aerodromo_destino AS d, count(*) AS w FROM ft
          WHERE icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL AND ad IS NOT NULL
          GROUP BY 1, 2)"""

AIRPORT_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
und AS (SELECT o AS a, d AS b FROM links UNION SELECT d, o FROM links),
nodes AS (SELECT a AS id FROM und UNION SELECT o FROM links),
reach(src, node) AS (SELECT id, id FROM nodes UNION SELECT r.src, u.b FROM reach r JOIN und u ON u.a = r.node),
comp AS (SELECT src AS icao, min(node) AS component FROM reach GROUP BY src)
SELECT icao, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""


def busiest_origin(links: DataFrame) -> str | None:
    """The origin with the most operated records (ties to the smallest code)."""
    top = (
        links.groupBy("o").agg(F.sum("w").alias("n")).orderBy(F.desc("n"), F.asc("o")).select("o").limit(1).collect()
    )
    return top[0][0] if top else None


def min_hops_from_hub(spark, root: str, hub: str | None = None) -> DataFrame:
    """Fewest operated legs from the hub (default: the busiest origin) to each reachable airport."""
    links = _operated_links(spark, root).where(F.col("o") != F.col("d"))
    hub = hub or busiest_origin(links)
    if hub is None:
        return spark.createDataFrame([], "icao string, hops int")
    hops = graph.bfs_hops(links.select(F.col("o").alias("src"), F.col("d").alias("dst")), hub)
    return hops.select(F.col("id").alias("icao"), F.col("hops").cast("int").alias("hops"))


MIN_HOPS_FROM_HUB_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
l AS (SELECT o, d, w FROM links WHERE o <> d),
hub AS (SELECT o FROM l GROUP BY o ORDER BY sum(w) DESC, o LIMIT 1),
bfs(icao, hops) AS (
  SELECT o, 0 FROM hub
  UNION
  SELECT l.d, b.hops + 1 FROM bfs b JOIN l ON l.o = b.icao WHERE b.hops < (SELECT count(*) FROM l))
SELECT icao, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY icao
"""


def airport_pagerank(spark, root: str) -> DataFrame:
    """PageRank of airports in the weighted directed network of operated flights."""
    links = _operated_links(spark, root).where(F.col("o") != F.col("d"))
    ranks = graph.pagerank(links.select(F.col("o").alias("src"), F.col("d").alias("dst"), "w"))
    return ranks.select(F.col("id").alias("icao"), "rank")


def two_leg_connections(spark, root: str, min_min: int = 45, max_min: int = 240) -> DataFrame:
    """Same-carrier two-leg connections through each transfer airport within a time window.

    Time is cut into spans as long as the window.  Each arrival goes to its span and each
    departure to those that its window reaches, two at most, so legs meet by (carrier, via,
    span) and no (carrier, airport) group is ever paired whole.  Legs of one route and second are
    counted where they meet, and a matched pair adds ``n_in * n_out`` connections.
    """
    f = tables.flight_records(spark, root)
    lo, hi = min_min * 60, max_min * 60
    span = max(hi - lo, 3600)
    named = ("icao_empresa_aerea", "icao_aerodromo_origem", "icao_aerodromo_destino")
    # Of what else tells two rows apart, a hash travels; nulls count by their place.
    rest = [c for c in f.columns if c not in (*named, "partida_real", "chegada_real")]
    record = F.xxhash64(*[part for c in rest for part in (F.col(c).isNull(), F.col(c))])
    legs = f.dropna(subset=list(named)).select(
        F.col("icao_empresa_aerea").alias("carrier"),
        F.col("icao_aerodromo_origem").alias("o"),
        F.col("icao_aerodromo_destino").alias("d"),
        epoch_seconds(flight_time("partida_real")).alias("dep_s"),
        epoch_seconds(flight_time("chegada_real")).alias("arr_s"),
        record.alias("record"),
    ).where(F.col("dep_s").isNotNull() & F.col("arr_s").isNotNull())
    # Repeats are told after the shuffle: few rows have any, so to look for them before saves little.
    legs = legs.repartition("record").distinct()
    at = ("carrier", "via", "span")
    arriving = legs.select("carrier", F.col("d").alias("via"), F.floor(F.col("arr_s") / span).alias("span"), F.col("o").alias("origin"), "arr_s")
    reached = F.sequence(F.floor((F.col("dep_s") - hi) / span), F.floor((F.col("dep_s") - lo) / span))
    leaving = legs.select("carrier", F.col("o").alias("via"), F.explode(reached).alias("span"), F.col("d").alias("destination"), "dep_s")
    arriving = arriving.repartition(*at).groupBy(*at, "origin", "arr_s").agg(F.count("*").alias("n_in"))
    leaving = leaving.repartition(*at).groupBy(*at, "destination", "dep_s").agg(F.count("*").alias("n_out"))
    pairs = arriving.join(leaving, list(at)).where(
        (F.col("dep_s") - F.col("arr_s")).between(lo, hi) & (F.col("destination") != F.col("origin"))
    )
    return pairs.groupBy("carrier", "origin", "via", "destination").agg(
        F.sum(F.col("n_in") * F.col("n_out")).cast("bigint").alias("connections")
    )


TWO_LEG_CONNECTIONS_SQL = f"""
WITH legs AS (
  SELECT DISTINCT icao_empresa_aerea AS carrier, icao_aerodromo_origem AS o, icao_aerodromo_destino AS d,
         {q.ts('partida_real')} AS dep, {q.ts('chegada_real')} AS arr, x.*
  FROM flight_records x
  WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
    AND {q.ts('partida_real')} IS NOT NULL AND {q.ts('chegada_real')} IS NOT NULL)
SELECT l1.carrier, l1.o AS origin, l1.d AS via, l2.d AS destination, count(*) AS connections
FROM legs l1 JOIN legs l2 ON l1.carrier = l2.carrier AND l2.o = l1.d
WHERE {q.minutes('l1.arr', 'l2.dep')} BETWEEN 45 AND 240 AND l2.d <> l1.o
GROUP BY 1, 2, 3, 4
"""
