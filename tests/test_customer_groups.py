"""Value scores, person groups, nearest franchises and the demand forecast."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.forecast import daily_demand
from strata.operators.nearest import EARTH_RADIUS_KM, nearest_other
from strata.operators.ordering import quintile
from strata.plans import customers, franchises, sales_feed
from support import assert_same_rows, data_dir, duckdb_rows

UTC = dt.timezone.utc


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (sales_feed.customer_value_scores, sales_feed.CUSTOMER_VALUE_SCORES_SQL),
        (customers.customer_person_groups, customers.CUSTOMER_PERSON_GROUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_sql(spark, job, sql, data_set):
    assert_same_rows(job(spark, data_dir(data_set)), sql, data_dir(data_set))


def test_quintiles(spark):
    rows = spark.createDataFrame([(v,) for v in [1, 1, 1, 2, 3, 4, 4, 5, 6, 7]], "v bigint")
    found = {r.v: r.score for r in rows.select("v", quintile(rows, "v").alias("score")).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 3, 5: 4, 6: 5, 7: 5}
    assert rows.limit(1).select(quintile(rows.limit(1), "v")).first()[0] == 1
    assert rows.where("v > 9").select(quintile(rows.where("v > 9"), "v")).count() == 0


def distance(a, b) -> float:
    (lon, lat), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(half)))


def test_nearest_equals_all_pairs(spark):
    chosen = random.Random(5)
    points = [(chosen.uniform(-180, 180), chosen.uniform(-90, 90)) for _ in range(60)]
    points += [(10 + chosen.gauss(0, 0.01), 50 + chosen.gauss(0, 0.01)) for _ in range(150)]  # a crowded city
    # Both sides of the 180th meridian, both poles, and one point three times.
    points += [(179.999, 5.0), (-179.999, 5.0), (0.0, 90.0), (120.0, 89.9), (-60.0, 89.9), (7.0, -90.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id bigint, lon double, lat double")
    found = {r.id: r for r in nearest_other(rows, "id", "lon", "lat").collect()}
    assert len(found) == len(points)
    for i, point in enumerate(points):
        best = min(distance(point, other) for k, other in enumerate(points) if k != i)
        assert found[i].nearest != i
        assert found[i].distance_km == pytest.approx(best, abs=1e-6)
        assert distance(point, points[found[i].nearest]) == pytest.approx(best, abs=1e-6)


def test_nearest_of_one_and_of_two_opposite_points(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0), (2, 180.0, 0.0)], "id bigint, lon double, lat double")
    assert [r.distance_km for r in nearest_other(rows, "id", "lon", "lat").collect()] == [pytest.approx(math.pi * EARTH_RADIUS_KM)] * 2
    assert [tuple(r) for r in nearest_other(rows.where("id = 1"), "id", "lon", "lat").collect()] == [(1, None, None)]


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_franchises_with_valid_coordinates_have_a_neighbour(spark, data_set):
    valid = "SELECT DISTINCT franchiseID FROM franchise_feed WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    found = franchises.franchise_nearest_neighbour(spark, data_dir(data_set))
    assert_same_rows(found.where("distance_km >= 0").select("franchiseID"), valid, data_dir(data_set))


def test_forecast_beats_simple_guesses(spark):
    """Squared errors against what was sold, compared with nothing and with the sales four weeks before."""
    folder = data_dir("sf0.01")
    forecast = {(r.franchiseID, r.sale_date): r.forecast_units for r in sales_feed.sales_demand_forecast(spark, folder).collect()}
    units = "SELECT franchiseID, CAST(timezone('UTC', sold_at) AS DATE) AS day, sum(quantity) FROM ({}) s GROUP BY ALL"
    actual = {(f, d): int(n) for f, d, n in duckdb_rows(units.format(sales_feed.SALES_LATEST_SQL), folder)[1]}
    known = sales_feed.SALES_LATEST_SQL.replace("FROM sale_records", "FROM (SELECT * FROM sale_records WHERE ingested_at < '2026-06-01 00:00:00+00') k")
    before = {(f, d): int(n) for f, d, n in duckdb_rows(units.format(known), folder)[1]}
    error = lambda guess: sum((guess(f, d) - actual.get((f, d), 0)) ** 2 for f, d in forecast)
    ours = error(lambda f, d: forecast[f, d])
    assert ours < error(lambda f, d: 0)
    assert ours < error(lambda f, d: before.get((f, d - dt.timedelta(28)), 0))
    assert len(forecast) == 28 * len({f for f, _ in forecast})


def test_forecast_of_steady_sales(spark):
    """One store sells 2 a day and 9 on Saturdays; another one closed long ago."""
    first = dt.datetime(2026, 1, 5, 12, tzinfo=UTC)
    rows = [(1, 9 if day % 7 == 5 else 2, first + dt.timedelta(day)) for day in range(140)]
    rows.append((2, 50, first - dt.timedelta(400)))
    sales = spark.createDataFrame(rows, "franchiseID bigint, quantity int, sold_at timestamp")
    found = daily_demand(sales, (first + dt.timedelta(140)).date(), 7).orderBy("franchiseID", "sale_date").collect()
    assert [r.forecast_units for r in found] == pytest.approx([2, 2, 2, 2, 2, 9, 2] + [0] * 7)
