"""Graph jobs checked against brute-force answers computed in the test."""

import numpy as np
from pyspark.sql import functions as F

from aerolake.operators import graph
from aerolake.plans import network
from tests.conftest import data_root


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string, w long")


def test_pagerank_matches_power_iteration(spark):
    # A small network made up for the test: a cycle, a dangling node, a self-contained pair.
    pairs = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("C", "D", 1), ("E", "F", 5), ("F", "E", 1),
             ("A", "B", 2)]
    got = {r["id"]: r["rank"] for r in graph.pagerank(_edges(spark, pairs)).collect()}
    nodes = sorted({x for p in pairs for x in p[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in pairs:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    p = m / np.where(out > 0, out, 1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (p @ r + r[out == 0].sum() / n)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-6 * r[idx[node]]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_and_hops_on_a_made_up_graph(spark):
    # Undirected pieces {A,B,C,D}, {E,F} and a lone self-linked G.
    edges = spark.createDataFrame([("B", "A"), ("C", "B"), ("D", "C"), ("F", "E"), ("G", "G")], "a string, b string")
    nodes = spark.createDataFrame([(x,) for x in "ABCDEFG"], "id string")
    comp = {r["id"]: r["component"] for r in graph.connected_components(nodes, edges).collect()}
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "E", "G": "G"}
    directed = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "C"), ("C", "D"), ("E", "A")], "src string, dst string")
    hops = {r["id"]: r["hops"] for r in graph.bfs_hops(directed, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 1, "D": 2}


def test_airport_pagerank_sums_to_one(spark):
    ranks = network.airport_pagerank(spark, data_root("sf0.001"))
    total, smallest = ranks.agg(F.sum("rank"), F.min("rank")).first()
    assert abs(total - 1) < 1e-9 and smallest > 0


def test_airport_pagerank_matches_dense_iteration_on_landed_flights(spark):
    root = data_root("sf0.001")
    from aerolake.plans import duckdb_sql as q
    from tests.compare import duck_connection

    links = duck_connection(root).sql(
        f"WITH {q.FLIGHTS_TS_CTE} SELECT icao_aerodromo_origem, icao_aerodromo_destino, count(*) FROM ft "
        "WHERE icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL AND ad IS NOT NULL "
        "AND icao_aerodromo_origem <> icao_aerodromo_destino GROUP BY 1, 2"
    ).fetchall()
    nodes = sorted({x for o, d, _ in links for x in (o, d)})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for o, d, w in links:
        m[idx[d], idx[o]] += w
    out = m.sum(axis=0)
    p = m / np.where(out > 0, out, 1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (p @ r + r[out == 0].sum() / n)
    got = {row["icao"]: row["rank"] for row in network.airport_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-6
