"""Reader options, table descriptions and collated report groups."""

import datetime as dt
from decimal import Decimal

import pytest

from ordersight.plans.profiling import describe_tables, resolve_table_name
from ordersight.plans.reports import LOOSE_COLLATION, report_filter_values, sales_by_dimension
from ordersight.sources.jdbc import jdbc_options
from tests.tables import table_set


def test_jdbc_options_for_a_partitioned_table_read():
    # The address and account are made up for the test.
    opts = jdbc_options("jdbc:mysql://db.example:3306/orders", "order_details", "id", 1, 1000, 8, user="reader")
    assert opts["dbtable"] == "order_details" and opts["numPartitions"] == "8"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"]) == ("id", "1", "1000")
    assert opts["user"] == "reader"


def test_jdbc_options_wrap_a_query_and_need_all_bounds():
    opts = jdbc_options("jdbc:mysql://db.example/orders", "SELECT id FROM orders")
    assert opts["dbtable"] == "(SELECT id FROM orders) AS extract"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:mysql://db.example/orders", "orders", "id", 1)


def test_table_names_resolve_in_any_case(spark, sf001):
    assert resolve_table_name("CUSTOMERS") == "customers"
    rows = describe_tables(spark, sf001, ["Products"]).collect()
    assert rows[0].table_name == "products" and [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_collated_report_merges_spellings(spark):
    shop = table_set(
        spark,
        customers=[
            {"id": 1, "country_region": "México", "company": "A"},
            {"id": 2, "country_region": "mexico ", "company": "B"},
            {"id": 3, "country_region": "USA", "company": "C"},
        ],
        sales_orders=[{"id": i, "customer_id": i, "order_date": dt.datetime(2024, 1, i)} for i in (1, 2, 3)],
        order_details=[
            {"id": i, "order_id": i, "quantity": Decimal(1), "unit_price": Decimal(10), "discount": 0.0}
            for i in (1, 2, 3)
        ],
        sales_reports=[{"group_by": "country_region", "is_default": False}],
    )
    exact = {r.member: r.revenue for r in sales_by_dimension(shop).collect()}
    assert exact == {"México": 10, "mexico ": 10, "USA": 10}
    loose = {r.member: r.revenue for r in sales_by_dimension(shop, collation=LOOSE_COLLATION).collect()}
    assert loose == {"México": 20, "USA": 10}
    members = [r.member for r in report_filter_values(shop, "country_region").collect()]
    assert members == ["México", "USA", "mexico "]
