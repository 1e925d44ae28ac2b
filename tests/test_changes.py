"""Incremental backups, table listings, workflow rules and type checks on small hand-written tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from ordersight.plans import integrity, purchasing
from ordersight.plans.facts import sales_fact_table
from ordersight.plans.sales import sales_kpis
from ordersight.sources.catalog import list_tables
from ordersight.sources.dump import backup_type_violations, misfits
from ordersight.sources.incremental import restore_changed, save_changes
from ordersight.sources.snapshot import backup_tables, current_table
from ordersight.sources.tables import TableSet
from tests.tables import table_set

DAY = dt.datetime(2024, 5, 1, 10)


def test_backup_and_difference_restore_every_copy(spark, tmp_path):
    schema = "id long, name string, price decimal(19,4), at timestamp_ntz"
    a, b, null = (1, "a", Decimal("1"), DAY), (1, "a ", Decimal("1"), DAY), (None, None, None, None)
    old = [a, a, b, null, null, null, (2, "gone", None, DAY)]
    new = [a, a, a, a, b, null, (2, "changed", None, DAY), *[(3, "many", None, None)] * 25_000]
    folders = [str(tmp_path / name) for name in ("backup", "changes", "restored")]
    backup_tables(TableSet(spark, None, {"things": spark.createDataFrame(old, schema)}), folders[0], ["things"])
    summary = save_changes(TableSet(spark, None, {"things": spark.createDataFrame(new, schema)}), *folders[:2], ["things"])
    assert [tuple(r) for r in summary.collect()] == [("things", 7, 25_003, 3, 25_007)]
    restore_changed(spark, *folders, ["things"])
    assert Counter(map(tuple, current_table(spark, folders[2], "things").collect())) == Counter(new)


def test_listing_finds_added_and_forgets_dropped_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE listing LOCATION '{tmp_path / 'db'}'")
    listed = lambda: sorted(map(tuple, list_tables(spark, "listing").collect()))
    try:
        assert listed() == []
        spark.range(3).selectExpr("id", "id AS twice").write.saveAsTable("listing.Numbers")
        spark.sql("CREATE TABLE listing.nothing (a INT) USING parquet")
        spark.range(1).createOrReplaceTempView("a_view_elsewhere")
        assert listed() == [("nothing", 1), ("numbers", 2)]
        spark.sql("DROP TABLE listing.nothing")
        assert listed() == [("numbers", 2)]
    finally:
        spark.sql("DROP DATABASE listing CASCADE")
        spark.catalog.dropTempView("a_view_elsewhere")
    spark.range(3).write.parquet(str(tmp_path / "folder" / "Things.parquet"))
    assert list(map(tuple, list_tables(spark, folder=str(tmp_path / "folder")).collect())) == [("things", 1)]


def test_a_record_can_break_several_rules(spark):
    t = table_set(
        spark,
        sales_orders=[
            {"id": 1, "status_id": 3}, {"id": 1, "status_id": 3}, {"id": 2, "status_id": 2, "shipped_date": DAY}, {"id": 3, "status_id": None},
            {"id": 4, "status_id": 3, "shipped_date": DAY}, {"id": 5, "status_id": 0},
        ],
        invoices=[{"id": 1, "order_id": 2}, {"id": 2, "order_id": 3}, {"id": 3, "order_id": None}, {"id": 4, "order_id": 99}, {"id": 5, "order_id": 4}],
        order_details=[{"id": 1, "order_id": 2}, {"id": 2, "order_id": 4}],
        purchase_orders=[{"id": 1, "status_id": 2}, {"id": 2, "status_id": 3}, {"id": 3, "status_id": None}],
        purchase_order_details=[
            {"id": 7, "purchase_order_id": 2, "posted_to_inventory": True}, {"id": 8, "purchase_order_id": 2, "posted_to_inventory": True, "date_received": DAY},
        ],
    )
    assert sorted(map(tuple, integrity.workflow_violations(t).collect())) == [
        ("purchase_order_details", 7, "posted_not_received"), ("purchase_orders", 1, "approved_without_lines"),
        ("sales_orders", 1, "closed_not_shipped"), ("sales_orders", 1, "shipped_not_invoiced"), ("sales_orders", 3, "invoiced_without_lines"),
    ]


def test_values_that_do_not_fit_their_type(spark):
    big, insert = "9" * 14, "INSERT INTO `order_details` VALUES "
    lines = [
        f"{insert}(1,2,3,{big}.99999,00{big}9.5,1e-3,'2024-04-30 23:59:59'),(9223372036854775808,'x',NULL,{big}9,{big}99,1e999,'2024-04-31 00:00:00');",
        f"{insert}(1.0,' 2','NULL','',-1.5,'NaN','2024-04-30'),(2,2,2,.5,5.,-0,'2024-02-30 00:00:00');",
        f"{insert}('bad',2,3",
        "INSERT INTO `customers` VALUES ('c1','a','b','c','d','1e5');",
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, text string")
    found = sorted((r.line_no, r.column_name, r.value) for r in misfits(df, "order_details").collect())
    assert found == sorted([
        (0, "id", "9223372036854775808"), (0, "order_id", "x"), (0, "quantity", f"{big}9"), (0, "unit_price", f"{big}99"), (0, "discount", "1e999"),
        (0, "date_allocated", "2024-04-31 00:00:00"), (1, "id", "1.0"), (1, "order_id", " 2"), (1, "product_id", "NULL"), (1, "quantity", ""),
        (1, "discount", "NaN"), (1, "date_allocated", "2024-04-30"), (1, "date_allocated", "2024-02-30 00:00:00"),
    ])
    counts = {tuple(r) for r in backup_type_violations(TableSet(spark, None, {"dump_lines": df})).collect()}
    assert ("customers", "id", 1) in counts and ("order_details", "date_allocated", 3) in counts and len(counts) == 8


def test_supplier_punctuality(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    line = lambda id, order, received: {"id": id, "purchase_order_id": order, "quantity": Decimal("1.5"), "unit_cost": Decimal("0.03"), "date_received": received}
    t = table_set(
        spark,
        suppliers=[{"id": 1, "company": "A"}, {"id": 2, "company": "A"}],
        purchase_orders=[{"id": 1, "supplier_id": 1, "expected_date": DAY}, {"id": 2, "supplier_id": 1}, {"id": 3, "supplier_id": 9, "expected_date": DAY}],
        purchase_order_details=[line(1, 1, DAY.replace(hour=23)), line(2, 1, day(1)), line(3, 1, None), line(4, 2, None), line(5, 3, DAY), line(6, 8, DAY)],
    )
    assert sorted(map(tuple, purchasing.supplier_scorecard(t).collect())) == [
        (1, "A", None, 4, Decimal("0.18"), 1, 1, 1, 33.3), (2, "A", None, 0, Decimal("0.00"), 0, 0, 0, None),
    ]


def test_fact_table_keeps_every_line_and_the_totals(spark, odd):
    t = TableSet(spark, odd)
    facts = sales_fact_table(t)
    totals = facts.selectExpr("count(*)", "count(DISTINCT line_id)", "sum(quantity)", "CAST(bround(sum(net), 0) AS bigint)").first()
    kpis = sales_kpis(t).first()
    assert totals[0] == totals[1] and {totals[2], totals[3]} <= set(kpis)
