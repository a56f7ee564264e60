"""Approximate aggregates stay within their promised error of the exact answers."""

import math

from aerolake.plans import approx
from tests.compare import duck_connection
from tests.conftest import data_root


def test_distinct_routes_within_ten_percent(spark):
    root = data_root("sf0.01")
    exact = {r[0]: (r[1], r[2]) for r in duck_connection(root).sql(approx.EXACT_DISTINCT_ROUTES_SQL).fetchall()}
    got = approx.approx_distinct_routes_per_airline(spark, root).collect()
    assert len(got) == len(exact)
    for carrier, est, flights in got:
        routes, n = exact[carrier]
        assert flights == n and abs(est - routes) <= 0.1 * routes


def test_distinct_carriers_within_ten_percent(spark):
    root = data_root("odd")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_connection(root).sql(approx.EXACT_DISTINCT_CARRIERS_SQL).fetchall()}
    got = approx.approx_distinct_carriers_per_airport_month(spark, root).collect()
    assert len(got) == len(exact)
    for airport, month, est, deps in got:
        carriers, n = exact[(airport, month)]
        assert deps == n and abs(est - carriers) <= 0.1 * carriers


def test_delay_quantiles_hit_the_right_positions(spark):
    root = data_root("sf0.01")
    exact = {r[0]: r[1] for r in duck_connection(root).sql(approx.EXACT_DELAYS_SQL).fetchall()}
    got = approx.approx_delay_quantiles_per_airport(spark, root).collect()
    assert len(got) == len(exact)
    for airport, flights, p50, p90 in got:
        delays = exact[airport]
        assert flights == len(delays)
        for q, value in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * flights)
            positions = [i + 1 for i, d in enumerate(delays) if abs(d - value) < 1e-9]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * flights + 1


def test_heavy_hitters_rule(spark):
    root = data_root("odd")
    exact = duck_connection(root).sql(approx.EXACT_ROUTE_SHARES_SQL).fetchall()
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx.heavy_hitter_routes(spark, root).collect()}
    total = sum(r[2] for r in exact)
    for origin, dest, flights, share in exact:
        if share >= 0.005:
            assert (origin, dest) in got
            assert abs(got[(origin, dest)][0] - flights) <= 0.001 * total
        if share < 0.004:
            assert (origin, dest) not in got
