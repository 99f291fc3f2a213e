"""Approximate jobs stay within their stated error of exact, brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import medallion, sales_feed
from support import data_dir


def close_enough(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_gold_kpi_approx_within_bounds(spark, data_set):
    folder = data_dir(data_set)
    exact = {(r.continent, r.country): r for r in medallion.gold_kpi_clients_per_franchise(spark, folder).collect()}
    approx = medallion.gold_kpi_approx(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.continent, r.country)]
        assert close_enough(r.nb_clients, e.nb_clients) and close_enough(r.nb_franchises, e.nb_franchises)
        assert (r.clients_par_franchise is None) == (e.clients_par_franchise is None)
        if e.clients_par_franchise:
            assert abs(r.clients_par_franchise - e.clients_par_franchise) <= 0.1 * e.clients_par_franchise


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_distinct_customers_approx_within_bounds(spark, data_set):
    folder = data_dir(data_set)
    exact = {r.franchiseID: r for r in sales_feed.clients_per_franchise_from_sales(spark, folder).collect()}
    feed = sales_feed.sales_feed(spark, folder)
    rows = {r.franchiseID: r.n for r in feed.groupBy("franchiseID").agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = sales_feed.sales_distinct_customers_approx(spark, folder).collect()
    assert {r.franchiseID for r in approx} == set(exact)
    for r in approx:
        assert r.n_rows == rows[r.franchiseID]
        assert close_enough(r.n_customers, exact[r.franchiseID].n_customers)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_amount_quantiles_rank_bounds(spark, data_set):
    folder = data_dir(data_set)
    current = sales_feed.current_sales(sales_feed.sales_feed(spark, folder)).where(F.col("amount").isNotNull())
    amounts: dict = {}
    for r in current.select("continent", "amount").collect():
        amounts.setdefault(r.continent, []).append(r.amount)
    got = sales_feed.sales_amount_quantiles(spark, folder).collect()
    assert {r.continent for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r.continent])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} does not occur in {r.continent}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
