"""Runs that act on the database: filling back orders, billing, restocking and receiving.

Each run decides about all its rows at once, writes what it creates or changes
as one committed version, and returns its decisions as read back. New ids
continue after the largest id in use. A run over its own results finds nothing
left to do, so a repeated run does no harm.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordersight.functions.measures import half_even
from ordersight.operators.dedup import once_per_key
from ordersight.operators.ids import assign_ids, largest_id
from ordersight.operators.running import running_total
from ordersight.plans.common import LEDGER_SQL, LINES_SQL, NET_SQL, ORDERS_SQL, orders, priced_lines
from ordersight.plans.inventory import PURCHASED, active_purchase_lines, stock_levels
from ordersight.plans.loading import apply_defaults
from ordersight.session import fresh_folder
from ordersight.sources import growing, versions
from ordersight.sources.snapshot import copy_all
from ordersight.sources.tables import TableSet, job, schema_of

RUN_DATE = dt.datetime(2025, 1, 1)
# Order-line status codes.
ALLOCATED, ON_ORDER, NO_STOCK = 1, 4, 5
WITH_STOCK = (1, 2, 3)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    versions.write_version(df, folder)
    return versions.read_latest(df.sparkSession, folder, df.schema)


@job
def fill_back_orders(t: TableSet, out: str | None = None) -> DataFrame:
    """Back-ordered lines with the units needed up to each in its product's queue, and their new status.

    A queue runs by order date, order and line. A line is allocated if the free
    stock covers it and all lines ahead of it, whether those are filled or not.
    """
    waiting = t["order_details"].where(F.col("status_id").isin(ON_ORDER, NO_STOCK) & F.col("product_id").isNotNull())
    waiting = once_per_key(waiting, "id", ["order_id", "product_id", "quantity", "status_id"])
    queued = waiting.join(orders(t, "order_date"), "order_id", "inner")
    queued = running_total(queued, "product_id", ["order_date", "order_id", "id"], "quantity", "needed")
    levels = stock_levels(t).select("product_id", "available")
    stocked = queued.join(levels, "product_id", "left").withColumn("available", F.coalesce("available", F.lit(0)).cast("bigint"))
    filled = F.when(F.col("needed") <= F.col("available"), F.lit(ALLOCATED)).otherwise(F.col("status_id"))
    decided = stocked.select(
        "id", "order_id", "product_id", "quantity", F.col("needed").cast("decimal(38,4)").alias("needed"),
        "available", filled.cast("int").alias("new_status_id"),
    )
    return _stored(decided, out or fresh_folder(t.spark, "back-orders"))


_AVAILABLE_SQL = f"""
SELECT product_id, CAST(SUM(CASE WHEN transaction_type = 1 THEN quantity ELSE -quantity END) AS BIGINT) AS available
FROM {LEDGER_SQL} GROUP BY product_id
"""

FILL_BACK_ORDERS_SQL = f"""
WITH s AS ({_AVAILABLE_SQL}),
q AS (SELECT d.id, d.order_id, d.product_id, d.quantity, d.status_id,
             CAST(SUM(d.quantity) OVER (PARTITION BY d.product_id ORDER BY o.order_date, d.order_id, d.id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS needed
      FROM {LINES_SQL} d JOIN {ORDERS_SQL} o ON d.order_id = o.id
      WHERE d.status_id IN (4, 5) AND d.product_id IS NOT NULL)
SELECT q.id, q.order_id, q.product_id, q.quantity, q.needed, COALESCE(s.available, 0) AS available,
       CASE WHEN q.needed <= COALESCE(s.available, 0) THEN 1 ELSE q.status_id END AS new_status_id
FROM q LEFT JOIN s ON s.product_id = q.product_id
"""


def uninvoiced_orders(t: TableSet, invoices: DataFrame) -> DataFrame:
    """Orders without an invoice: fees, exact sum of their lines, and why they can't be billed, NULL if they can."""
    has_stock = F.coalesce(F.col("status_id").isin(*WITH_STOCK), F.lit(False))
    sums = priced_lines(t, "order_id", "status_id").groupBy("order_id").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(34,12)").alias("net"), F.every(has_stock).alias("allocated")
    )
    fee = lambda name: F.coalesce(F.col(name), F.lit(Decimal(0))).cast("decimal(19,4)")
    missing = orders(t, "taxes", "shipping_fee").join(invoices.select("order_id"), "order_id", "left_anti")
    refused = F.when(F.col("allocated").isNull(), "no lines").when(~F.col("allocated"), "stock not allocated")
    return missing.join(sums, "order_id", "left").select(
        "order_id", fee("taxes").alias("tax"), fee("shipping_fee").alias("shipping"), "net", refused.alias("reason")
    )


@job
def invoice_run(t: TableSet, store: str | None = None, out: str | None = None, run_date: dt.datetime = RUN_DATE) -> DataFrame:
    """The invoices created for all orders that have none and whose lines all have stock allocated.

    They are appended to the invoices at `store`, which takes over the given
    ones first if it is new. Refused orders are written to `out` with the reason.
    """
    store, out = store or fresh_folder(t.spark, "invoices"), out or fresh_folder(t.spark, "refused-orders")
    invoices = growing.read_or_start(t["invoices"], store)
    found = _stored(uninvoiced_orders(t, invoices), os.path.join(out, "uninvoiced"))
    versions.write_version(found.where("reason IS NOT NULL").select("order_id", "reason"), os.path.join(out, "refused"))

    nothing = lambda kind: F.lit(None).cast(kind)
    drafts = found.where("reason IS NULL").select(
        nothing("bigint").alias("id"), "order_id", F.lit(run_date).cast("timestamp_ntz").alias("invoice_date"),
        nothing("timestamp_ntz").alias("due_date"), "tax", "shipping",
        half_even(F.col("net") + F.col("tax") + F.col("shipping"), 2).cast("decimal(19,4)").alias("amount_due"),
    )
    billed = assign_ids(drafts, "id", ["order_id"], top=largest_id(invoices))
    return t.spark.read.schema(billed.schema).parquet(growing.append(billed, store))


INVOICE_RUN_SQL = f"""
WITH l AS (SELECT order_id, SUM({NET_SQL}) AS net, bool_and(COALESCE(status_id IN (1, 2, 3), FALSE)) AS allocated
           FROM {LINES_SQL} GROUP BY order_id),
o AS (SELECT o.id AS order_id, COALESCE(taxes, 0) AS tax, COALESCE(shipping_fee, 0) AS shipping, COALESCE(l.net, 0) AS net
      FROM {ORDERS_SQL} o JOIN l ON l.order_id = o.id
      WHERE l.allocated AND o.id NOT IN (SELECT order_id FROM invoices WHERE order_id IS NOT NULL))
SELECT (SELECT COALESCE(MAX(id), 0) FROM invoices) + row_number() OVER (ORDER BY order_id) AS id, order_id,
       TIMESTAMP '2025-01-01' AS invoice_date, CAST(NULL AS TIMESTAMP) AS due_date, tax, shipping,
       CAST(round_even(net + tax + shipping, 2) AS DECIMAL(19,4)) AS amount_due
FROM o
"""


def first_known_supplier(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """`product_id, supplier_id`: the first id in each product's supplier list that is a supplier's."""
    listed = products.select("product_id", F.posexplode(F.split("supplier_ids", ";")).alias("place", "piece"))
    listed = listed.select("product_id", "place", F.trim("piece").alias("piece")).where(F.col("piece").rlike("^[0-9]+$"))
    listed = listed.withColumn("supplier_id", F.col("piece").try_cast("bigint"))
    known = listed.join(suppliers.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    return known.groupBy("product_id").agg(F.min_by("supplier_id", "place").alias("supplier_id"))


def restocking_needs(t: TableSet) -> DataFrame:
    """Products under their reorder level that nothing is on order for, with supplier, quantity and outcome."""
    columns = ["supplier_ids", "reorder_level", "target_level", "minimum_reorder_quantity", "standard_cost"]
    products = once_per_key(t["products"].where("reorder_level IS NOT NULL"), "id", columns).withColumnRenamed("id", "product_id")
    stocked = products.join(stock_levels(t).select("product_id", "available"), "product_id", "left")
    stocked = stocked.withColumn("available", F.coalesce("available", F.lit(0)))
    low = stocked.where("available < reorder_level").join(active_purchase_lines(t).select("product_id"), "product_id", "left_anti")
    quantity = F.greatest(F.col("target_level") - F.col("available"), F.col("minimum_reorder_quantity").cast("bigint"))
    wanted = low.withColumn("quantity", quantity.cast("bigint")).join(first_known_supplier(low, t["suppliers"]), "product_id", "left")
    outcome = F.when(F.col("supplier_id").isNull(), "no_supplier").when(F.coalesce(F.col("quantity"), F.lit(0)) < 1, "no_quantity")
    return wanted.select(
        "product_id", outcome.otherwise("ordered").alias("outcome"), "supplier_id", "quantity", F.col("standard_cost").alias("unit_cost")
    )


@job
def restock_purchase_orders(t: TableSet, out: str | None = None, run_date: dt.datetime = RUN_DATE) -> DataFrame:
    """What is ordered, or why not, for every product under its reorder level.

    New purchase orders, one per supplier, their lines and the products set
    aside are committed together as one version of `out`, so no reader meets an
    order without its lines.
    """
    spark = t.spark
    out = out or fresh_folder(spark, "restocking")
    needs = _stored(restocking_needs(t), os.path.join(out, "needs"))
    suppliers = needs.where("outcome = 'ordered'").select("supplier_id").distinct().withColumn("id", F.lit(None).cast("bigint"))
    heads = assign_ids(suppliers, "id", ["supplier_id"], top=largest_id(t["purchase_orders"]))
    numbered = heads.select("supplier_id", F.lit("ordered").alias("outcome"), F.col("id").alias("purchase_order_id"))
    decided = needs.join(numbered, ["supplier_id", "outcome"], "left").select(
        "product_id", "outcome", "purchase_order_id", "supplier_id", "quantity", "unit_cost"
    )
    lines = decided.where("outcome = 'ordered'").select(
        F.lit(None).cast("bigint").alias("id"), "purchase_order_id", "product_id", "quantity", "unit_cost"
    )
    lines = assign_ids(lines, "id", ["purchase_order_id", "product_id"], top=largest_id(t["purchase_order_details"]))

    version, path = versions.new_version(spark, out)
    tables = {
        "purchase_orders": apply_defaults(heads, "purchase_orders", run_date),
        "purchase_order_details": apply_defaults(lines, "purchase_order_details", run_date),
        "set_aside": decided.where("outcome <> 'ordered'").select("product_id", "outcome"),
        "decisions": decided,
    }
    copy_all({name: (df, os.path.join(path, name)) for name, df in tables.items()})
    versions.commit(spark, out, version, path)
    return spark.read.schema(decided.schema).parquet(os.path.join(path, "decisions"))


RESTOCK_PURCHASE_ORDERS_SQL = f"""
WITH s AS ({_AVAILABLE_SQL}),
act AS (SELECT d.product_id FROM purchase_order_details d JOIN purchase_orders po ON d.purchase_order_id = po.id
        WHERE d.date_received IS NULL AND po.status_id IS DISTINCT FROM 3 AND d.product_id IS NOT NULL),
p AS (SELECT p.id AS product_id, p.supplier_ids, p.standard_cost AS unit_cost,
             greatest(target_level - COALESCE(s.available, 0), minimum_reorder_quantity) AS quantity
      FROM (SELECT DISTINCT * FROM products) p LEFT JOIN s ON s.product_id = p.id
      WHERE COALESCE(s.available, 0) < reorder_level AND p.id NOT IN (SELECT product_id FROM act)),
u AS (SELECT product_id, trim(unnest(string_split(supplier_ids, ';'))) AS piece,
             generate_subscripts(string_split(supplier_ids, ';'), 1) AS place FROM p),
k AS (SELECT product_id, arg_min(TRY_CAST(piece AS BIGINT), place) AS supplier_id FROM u
      WHERE regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) IN (SELECT id FROM suppliers) GROUP BY product_id),
r AS (SELECT p.product_id, k.supplier_id, CAST(p.quantity AS BIGINT) AS quantity, p.unit_cost,
             CASE WHEN k.supplier_id IS NULL THEN 'no_supplier' WHEN COALESCE(p.quantity, 0) < 1 THEN 'no_quantity' ELSE 'ordered' END AS outcome
      FROM p LEFT JOIN k ON k.product_id = p.product_id)
SELECT product_id, outcome,
       CASE WHEN outcome = 'ordered' THEN (SELECT COALESCE(MAX(id), 0) FROM purchase_orders)
            + dense_rank() OVER (PARTITION BY outcome ORDER BY supplier_id) END AS purchase_order_id,
       supplier_id, quantity, unit_cost
FROM r
"""


def _whole_units(quantity: Column) -> Column:
    return (quantity == F.floor(quantity)) & quantity.between(1, (1 << 31) - 1)


# A ledger movement with the purchase line that it books; readers of the ledger don't see that column.
BOOKED_SCHEMA = StructType([*schema_of("inventory_transactions").fields, StructField("purchase_line_id", LongType())])


@job
def post_receipts(t: TableSet, store: str | None = None, out: str | None = None, run_date: dt.datetime = RUN_DATE) -> DataFrame:
    """Delivered purchase lines that weren't in stock yet, with the ledger movement that each one made.

    Movements are appended to the ledger at `store`, which takes over the given
    one first if it is new. Each is stored with the purchase line that it books,
    so a run that follows a lost one finds the lines booked already and gives
    them the same movements. One version of `out` holds the posted lines as
    they now stand, and the refused lines.
    """
    spark = t.spark
    store, out = store or fresh_folder(spark, "stock-ledger"), out or fresh_folder(spark, "receipts")
    ledger = growing.read_or_start(t["inventory_transactions"], store)
    exists = lambda table, key: t[table].select(F.col("id").alias(key)).distinct().withColumn(f"known_{key}", F.lit(True))
    received = t["purchase_order_details"].where("date_received IS NOT NULL AND NOT posted_to_inventory")
    received = received.join(exists("products", "product_id"), "product_id", "left").join(exists("purchase_orders", "purchase_order_id"), "purchase_order_id", "left")
    booked = growing.read(spark, store, BOOKED_SCHEMA).where("purchase_line_id IS NOT NULL")
    booked = booked.select(F.col("purchase_line_id").alias("id"), F.col("id").alias("inventory_id"))
    received = received.drop("inventory_id").join(booked, "id", "left")
    fits = F.col("known_product_id").isNotNull() & F.col("known_purchase_order_id").isNotNull() & _whole_units(F.col("quantity"))
    outcome = F.when(fits | F.col("inventory_id").isNotNull(), "posted").otherwise("refused")
    judged = received.withColumn("outcome", outcome).drop("known_product_id", "known_purchase_order_id")
    posted = assign_ids(judged.where("outcome = 'posted'"), "inventory_id", ["id"], top=largest_id(ledger))
    judged = _stored(posted.unionByName(judged.where("outcome = 'refused'")), os.path.join(out, "judged"))

    posted, day = judged.where("outcome = 'posted'"), F.lit(run_date).cast("timestamp_ntz")
    movements = posted.join(booked.select("id"), "id", "left_anti").select(
        F.col("inventory_id").alias("id"), F.lit(PURCHASED).cast("tinyint").alias("transaction_type"), day.alias("transaction_created_date"),
        day.alias("transaction_modified_date"), "product_id", F.col("quantity").cast("int").alias("quantity"), "purchase_order_id",
        F.lit(None).cast("bigint").alias("customer_order_id"), F.lit(None).cast("string").alias("comments"), F.col("id").alias("purchase_line_id"),
    )
    line = schema_of("purchase_order_details").fieldNames()
    version, path = versions.new_version(spark, out)
    copy_all({
        "posted": (posted.withColumn("posted_to_inventory", F.lit(True)).select(*line), os.path.join(path, "posted")),
        "refused": (judged.where("outcome = 'refused'").select(*line), os.path.join(path, "refused")),
    })
    growing.append(movements, store)
    versions.commit(spark, out, version, path)
    return judged.select("id", "purchase_order_id", "product_id", "quantity", "outcome", "inventory_id")


POST_RECEIPTS_SQL = """
WITH r AS (SELECT id, purchase_order_id, product_id, quantity,
                  CASE WHEN product_id IN (SELECT id FROM products) AND purchase_order_id IN (SELECT id FROM purchase_orders)
                            AND quantity = floor(quantity) AND quantity BETWEEN 1 AND 2147483647 THEN 'posted' ELSE 'refused' END AS outcome
           FROM purchase_order_details WHERE date_received IS NOT NULL AND NOT posted_to_inventory)
SELECT *, CASE WHEN outcome = 'posted' THEN (SELECT COALESCE(MAX(id), 0) FROM inventory_transactions)
               + row_number() OVER (PARTITION BY outcome ORDER BY id) END AS inventory_id
FROM r
"""
