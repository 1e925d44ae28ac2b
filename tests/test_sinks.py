"""Backups, restores, the report store, the ledger merge and catalog creation."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ordersight.plans.ledger import merge_ledger
from ordersight.plans.loading import raw_load_validate
from ordersight.sources import versions
from ordersight.sources.catalog import create_tables
from ordersight.sources.dump import database_restore
from ordersight.sources.report_store import daily_sales_report, read_reports, write_report
from ordersight.plans.reports import report_dataset
from ordersight.sources.snapshot import backup_tables, current_table, restore_tables
from ordersight.sources.tables import TABLE_NAMES, TableSet


def _fresh():
    return tempfile.mkdtemp(prefix="sink-test-")


def test_snapshot_round_trip_keeps_every_row(spark, odd):
    t = TableSet(spark, odd)
    snap, target = _fresh(), _fresh()
    backup_tables(t, snap)
    result = {r.table_name: r for r in restore_tables(spark, snap, target).collect()}
    assert set(result) == set(TABLE_NAMES) and all(r.matches for r in result.values())
    for name in ("order_details", "inventory_transactions", "invoices"):
        restored = current_table(spark, target, name)
        assert restored.exceptAll(t[name]).count() == 0 and t[name].exceptAll(restored).count() == 0


def test_a_newer_snapshot_replaces_the_older(spark, odd, sf001):
    snap, target = _fresh(), _fresh()
    backup_tables(TableSet(spark, odd), snap, ["shippers", "products"])
    backup_tables(TableSet(spark, sf001), snap, ["shippers", "products"])
    counts = {r.table_name: r.restored_rows for r in restore_tables(spark, snap, target, ["products"]).collect()}
    assert counts == {"products": TableSet(spark, sf001)["products"].count()}


def test_rerun_replaces_only_its_own_date(spark, sf001):
    t = TableSet(spark, sf001)
    store = os.path.join(_fresh(), "reports")
    first, second = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
    write_report(report_dataset(t, first), store)
    write_report(report_dataset(t, second), store)
    write_report(report_dataset(t, first).where(F.col("section") == "kpi"), store)
    per_date = {r.report_date: r["count"] for r in read_reports(spark, store).groupBy("report_date").count().collect()}
    assert per_date[first] == 2 and per_date[second] > 2


def test_daily_report_store_holds_each_date_once(spark, sf001):
    stored = daily_sales_report(spark, sf001, store=os.path.join(_fresh(), "r"))
    assert stored.groupBy("report_date", "section", "position").count().where("count > 1").count() == 0
    assert stored.select("report_date").distinct().count() == 2


def test_ledger_merge_is_idempotent_and_split_insensitive(spark, odd):
    feed = TableSet(spark, odd)["inventory_transactions"]
    whole = merge_ledger(feed, os.path.join(_fresh(), "l"))
    store = os.path.join(_fresh(), "l")
    late_first = feed.where(F.col("transaction_modified_date") >= "2022-01-01")
    merge_ledger(late_first, store)
    merge_ledger(feed.exceptAll(late_first), store)
    again = merge_ledger(feed, store)
    assert again.count() == whole.count() == feed.select("id").distinct().count()
    assert again.exceptAll(whole).count() == 0


def test_versions_ignore_uncommitted_writes(spark):
    store = _fresh()
    versions.write_version(spark.range(3), store)
    spark.range(10).write.parquet(os.path.join(store, "data-999-partial"))
    assert versions.read_latest(spark, store).count() == 3


def test_database_restore_quarantines_cut_off_lines(spark, sf001):
    out = os.path.join(_fresh(), "restore")
    manifest = {r.table_name: (r.row_count, r.rejected_lines) for r in database_restore(spark, sf001, out).collect()}
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert manifest["customers"][1] + manifest["order_details"][1] == quarantine.count()
    assert quarantine.where(F.col("text").endswith(");")).count() == 0


def test_raw_load_summary_adds_up(spark, odd):
    summary = raw_load_validate(spark, odd, os.path.join(_fresh(), "load")).collect()
    for row in summary:
        assert row.rows_written == row.rows_read - row.copies_removed - row.rows_quarantined
        assert row.copies_removed > 0 and row.rows_quarantined > 0


def test_schema_create_replaces_the_namespace(spark, sf001):
    t = TableSet(spark, sf001)
    location = _fresh()
    create_tables(t, "order_db_test", location, tables=["shippers"])
    described = create_tables(t, "order_db_test", location, replace=True, tables=["shippers", "invoices"])
    assert {r.table_name for r in described.collect()} == {"shippers", "invoices"}
    assert described.where("row_count <> 0").count() == 0
    assert {r.name for r in spark.catalog.listTables("order_db_test")} == {"shippers", "invoices"}


def test_jobs_read_tables_created_in_the_catalog(spark, sf001):
    from ordersight.plans.sales import customer_revenue

    create_tables(TableSet(spark, sf001), "order_db_read", _fresh(), replace=True)
    assert customer_revenue(TableSet.from_catalog(spark, "order_db_read")).count() == 0


def test_ledger_merge_rewrites_only_the_ranges_it_touches(spark):
    import datetime as dt

    from ordersight.plans.ledger import read_ledger
    from ordersight.sources.ranged import range_folders
    from ordersight.sources.tables import schema_of

    def movements(rows):
        full = [(i, 1, dt.datetime(2024, 1, 1), modified, 7, qty, None, None, None) for i, modified, qty in rows]
        return spark.createDataFrame(full, schema_of("inventory_transactions"))

    store = os.path.join(_fresh(), "ledger")
    first = movements([(1, dt.datetime(2024, 1, 1), 5), (150, dt.datetime(2024, 1, 1), 6)])
    merge_ledger(first, store, range_size=100)
    before = {r.range: r.path for r in range_folders(spark, store).collect()}
    edit = movements([(2, dt.datetime(2024, 2, 1), 9), (1, dt.datetime(2024, 3, 1), 4)])
    merge_ledger(edit, store, range_size=100)
    after = {r.range: r.path for r in range_folders(spark, store).collect()}
    assert after[1] == before[1] and after[0] != before[0]
    assert sorted((r.id, r.quantity) for r in read_ledger(spark, store).collect()) == [(1, 4), (2, 9), (150, 6)]
