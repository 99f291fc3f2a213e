"""The lookup filter from Python and SQL on the worked example and awkward lookups."""

from __future__ import annotations

import pytest
from pyspark.errors import ParseException

from strata.operators import lookup

GEO = "city string, country string, continent string"
SALES = "sale_id bigint, city string, continent string, amount bigint"

GEO_ROWS = [("Ghent", "BE", "EU"), ("Tunis", "TN", "AF"), ("Accra", "GH", "AF"), ("Quito", "EC", "SA")]
# Sales 3 and 4 meet only one of the two conditions each.
SALES_ROWS = [
    (1, "Tunis", "AF", 40), (2, "Accra", "AF", 25), (3, "Ghent", "AF", 70), (4, "Accra", "EU", 90),
    (5, "Quito", "SA", 15), (6, "Accra", "AF", -5),
]


def setup_views(spark, geo_rows=GEO_ROWS, sales_rows=SALES_ROWS):
    geo = spark.createDataFrame(geo_rows, GEO)
    spark.createDataFrame(sales_rows, SALES).createOrReplaceTempView("lk_sales")
    lookup.lookup_keys(geo, "AF").createOrReplaceTempView("lk_city_af")
    return geo


def test_worked_example(spark):
    geo = setup_views(spark)
    assert sorted(r.city for r in lookup.lookup_keys(geo, "AF").collect()) == ["Accra", "Tunis"]
    view = lookup.define_filtered_view(spark, "lk_sales_af", "lk_sales", "lk_city_af", "AF")
    got = sorted((r.sale_id, r.amount) for r in spark.sql("SELECT * FROM lk_sales_af").collect())
    assert [s for s, _ in got] == [1, 2, 6] and sum(a for _, a in got) == 60
    assert view.columns == ["sale_id", "city", "continent", "amount"]
    listed = lookup.filter_by_values(spark, "lk_sales", ["Tunis", "Accra"], "AF")
    assert sorted(r.sale_id for r in listed.collect()) == [1, 2, 6]


def test_naming_a_python_list_in_sql_fails_and_creates_no_view(spark):
    setup_views(spark)
    with pytest.raises(ParseException):
        spark.sql(
            "CREATE OR REPLACE TEMP VIEW lk_broken AS SELECT * FROM lk_sales "
            "WHERE city IN city_af AND continent = 'AF'"
        )
    assert not spark.catalog.tableExists("lk_broken")


def test_repeated_and_null_lookup_keys(spark):
    geo_rows = GEO_ROWS + [("Accra", "GH", "AF"), (None, "XX", "AF"), ("Quito", "EC", None)]
    sales_rows = SALES_ROWS + [(108, None, "AF", 5), (109, "accra", "AF", 5), (110, "Accra", "af", 5)]
    geo = setup_views(spark, geo_rows, sales_rows)
    lookup.define_filtered_view(spark, "lk_sales_af2", "lk_sales", "lk_city_af", "AF")
    assert sorted(r.sale_id for r in spark.table("lk_sales_af2").collect()) == [1, 2, 6]
    facts = spark.table("lk_sales")
    assert sorted(r.sale_id for r in lookup.filter_by_lookup(facts, geo, "AF").collect()) == [1, 2, 6]


def test_empty_lookup_gives_no_rows(spark):
    setup_views(spark, geo_rows=[("Ghent", "BE", "EU")])
    assert spark.sql("SELECT count(*) FROM lk_city_af").collect()[0][0] == 0
    lookup.define_filtered_view(spark, "lk_sales_af3", "lk_sales", "lk_city_af", "AF")
    assert spark.table("lk_sales_af3").count() == 0
    assert lookup.filter_by_values(spark, "lk_sales", [], "AF").count() == 0


def test_many_keys_are_bound_as_literals(spark):
    keys = spark.range(1500).selectExpr("concat('c', id) AS city").unionByName(spark.sql("SELECT CAST(NULL AS string) AS city"))
    values = lookup.gather_keys(keys, "city")
    assert sorted(values) == sorted(f"c{i}" for i in range(1500))
    spark.createDataFrame([(1, "c1499", "AF", 1), (2, "c1500", "AF", 1), (3, None, "AF", 1)], SALES).createOrReplaceTempView("lk_many")
    found = lookup.filter_by_values(spark, "lk_many", values, "AF")
    assert [r.sale_id for r in found.collect()] == [1]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_agreement_contradictions_and_unknown_keys(spark):
    geo = spark.createDataFrame(GEO_ROWS + [("Quito", "EC2", "EU"), ("Nowhere", "ZZ", None)], GEO)
    sales = spark.createDataFrame(
        [(1, "Tunis", "AF", 40), (2, "Quito", "SA", 15), (3, "Quito", "EU", 7), (4, "Ghent", "eu", 1),
         (5, "Nowhere", "AF", 2), (6, None, "EU", 3), (7, "Ghent ", "EU", 4), (8, "Tunis", None, 5)],
        SALES,
    )
    per = {r.continent: (r.n_rows, r.total_amount) for r in lookup.lookup_agreement_by_group(sales, geo).collect()}
    assert per == {"AF": (1, 40), "SA": (1, 15), "EU": (1, 7)}
    assert sorted(r.sale_id for r in lookup.group_contradictions(sales, geo).collect()) == [4, 5]
    assert {r.city: r.n_rows for r in lookup.unknown_keys(sales, geo).collect()} == {None: 1, "Ghent ": 1}
    repeated = {r.city: (r.n_rows, r.n_countries, r.n_continents) for r in lookup.repeated_lookup_keys(geo).collect()}
    assert repeated == {"Quito": (2, 2, 2)}
