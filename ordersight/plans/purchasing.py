"""Purchasing jobs: open and received purchase lines, spend, lead times, approvals.

Purchase lines are unique by id; they reach suppliers through their purchase
order's supplier_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import day_span, display_name, half_even, mean_half_up, month_key, ratio_half_even
from ordersight.plans.inventory import active_purchase_lines
from ordersight.sources.tables import TableSet, job

VALUE_TYPE = "decimal(38,8)"


def _line_value() -> F.Column:
    return (F.col("quantity") * F.col("unit_cost")).cast(VALUE_TYPE)


@job
def open_purchase_lines(t: TableSet) -> DataFrame:
    """Purchase lines still to be received on purchase orders that are not Closed."""
    orders = t["purchase_orders"].select(F.col("id").alias("purchase_order_id"), "supplier_id", "expected_date")
    return active_purchase_lines(t).join(orders, "purchase_order_id", "inner").select(
        "id", "purchase_order_id", "supplier_id", "expected_date", "product_id", "quantity",
        _line_value().alias("value"),
    )


OPEN_PURCHASE_LINES_SQL = """
SELECT d.id, d.purchase_order_id, po.supplier_id, po.expected_date, d.product_id, d.quantity,
       CAST(d.quantity * d.unit_cost AS DECIMAL(38,8)) AS value
FROM purchase_order_details d JOIN purchase_orders po ON d.purchase_order_id = po.id
WHERE d.date_received IS NULL AND po.status_id IS DISTINCT FROM 3
"""


def _lines_with_orders(t: TableSet, *order_columns: str) -> DataFrame:
    orders = t["purchase_orders"].select(F.col("id").alias("purchase_order_id"), *order_columns)
    return t["purchase_order_details"].join(orders, "purchase_order_id", "inner")


@job
def purchase_spend_by_supplier_month(t: TableSet) -> DataFrame:
    """Purchase spend and units per supplier and month of purchase-order creation."""
    joined = _lines_with_orders(t, "supplier_id", "creation_date")
    return joined.groupBy("supplier_id", month_key("creation_date").alias("month")).agg(
        F.count_distinct("purchase_order_id").alias("order_count"),
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        half_even(F.sum(_line_value()), 2).alias("spend"),
    )


PURCHASE_SPEND_BY_SUPPLIER_MONTH_SQL = """
SELECT po.supplier_id, strftime(po.creation_date, '%Y-%m') AS month, COUNT(DISTINCT po.id) AS order_count,
       CAST(SUM(d.quantity) AS DECIMAL(38,4)) AS quantity,
       CAST(round_even(SUM(CAST(d.quantity * d.unit_cost AS DECIMAL(38,8))), 2) AS DECIMAL(38,2)) AS spend
FROM purchase_order_details d JOIN purchase_orders po ON d.purchase_order_id = po.id
GROUP BY 1, 2
"""


@job
def purchase_receipt_lead_time(t: TableSet) -> DataFrame:
    """Mean and longest days from purchase-order creation to receipt, per supplier."""
    received = _lines_with_orders(t, "supplier_id", "creation_date").where(F.col("date_received").isNotNull())
    sums = received.withColumn("days", day_span("date_received", "creation_date")).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("received_lines"), F.sum("days").alias("days"), F.max("days").alias("max_days")
    )
    return sums.select(
        "supplier_id",
        "received_lines",
        mean_half_up(F.col("days"), F.col("received_lines"), 1).alias("avg_days"),
        F.col("max_days").cast("int").alias("max_days"),
    )


PURCHASE_RECEIPT_LEAD_TIME_SQL = """
WITH d AS (SELECT po.supplier_id,
                  date_diff('day', CAST(po.creation_date AS DATE), CAST(d.date_received AS DATE)) AS days
           FROM purchase_order_details d JOIN purchase_orders po ON d.purchase_order_id = po.id
           WHERE d.date_received IS NOT NULL)
SELECT supplier_id, COUNT(*) AS received_lines,
       sign(SUM(days)) * ((2 * abs(SUM(days)) * 10 + COUNT(*)) // (2 * COUNT(*))) / 10.0 AS avg_days,
       CAST(MAX(days) AS INTEGER) AS max_days
FROM d GROUP BY supplier_id
"""


@job
def received_not_posted(t: TableSet) -> DataFrame:
    """Purchase lines received but never posted to inventory."""
    orders = t["purchase_orders"].select(F.col("id").alias("purchase_order_id"), "supplier_id")
    waiting = t["purchase_order_details"].where(
        F.col("date_received").isNotNull() & ~F.col("posted_to_inventory")
    )
    return waiting.join(orders, "purchase_order_id", "left").select(
        "id", "purchase_order_id", "supplier_id", "product_id", "quantity", "date_received"
    )


RECEIVED_NOT_POSTED_SQL = """
SELECT d.id, d.purchase_order_id, po.supplier_id, d.product_id, d.quantity, d.date_received
FROM purchase_order_details d LEFT JOIN purchase_orders po ON d.purchase_order_id = po.id
WHERE d.date_received IS NOT NULL AND NOT d.posted_to_inventory
"""


def _order_values(t: TableSet) -> DataFrame:
    """Per purchase order id on lines: line count, received lines, exact value."""
    return (
        t["purchase_order_details"]
        .groupBy("purchase_order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count("date_received").alias("received_lines"),
            F.sum(_line_value()).alias("value"),
        )
    )


@job
def employee_purchase_approvals(t: TableSet) -> DataFrame:
    """Purchase orders approved, and their value, per approving employee."""
    approved = t["purchase_orders"].where(F.col("approved_by").isNotNull()).select(
        F.col("id").alias("purchase_order_id"), F.col("approved_by").alias("employee_id"), "approved_date"
    )
    valued = approved.join(_order_values(t), "purchase_order_id", "left")
    per_employee = valued.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("approved_orders"),
        F.sum(F.coalesce(F.col("value"), F.lit(0))).alias("value"),
        F.min("approved_date").alias("first_approval"),
        F.max("approved_date").alias("last_approval"),
    )
    staff = t["employees"].select(F.col("id").alias("employee_id"), display_name().alias("employee_name"))
    return per_employee.join(staff, "employee_id", "inner").select(
        "employee_id",
        "employee_name",
        "approved_orders",
        half_even(F.col("value"), 2).alias("approved_value"),
        "first_approval",
        "last_approval",
    )


EMPLOYEE_PURCHASE_APPROVALS_SQL = """
WITH v AS (SELECT purchase_order_id, SUM(CAST(quantity * unit_cost AS DECIMAL(38,8))) AS value
           FROM purchase_order_details GROUP BY 1)
SELECT e.id AS employee_id, e.first_name || ' ' || e.last_name AS employee_name, COUNT(*) AS approved_orders,
       CAST(round_even(SUM(COALESCE(v.value, 0)), 2) AS DECIMAL(38,2)) AS approved_value,
       MIN(po.approved_date) AS first_approval, MAX(po.approved_date) AS last_approval
FROM purchase_orders po JOIN employees e ON po.approved_by = e.id LEFT JOIN v ON v.purchase_order_id = po.id
GROUP BY e.id, e.first_name, e.last_name
"""

# Purchase order status codes and their names.
PURCHASE_STATUS_NAMES = {0: "New", 1: "Submitted", 2: "Approved", 3: "Closed"}


@job
def purchase_order_status_summary(t: TableSet) -> DataFrame:
    """Purchase orders, lines, received lines and value per purchase-order status name."""
    names = F.create_map(*[x for k, v in PURCHASE_STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    orders = t["purchase_orders"].select(F.col("id").alias("purchase_order_id"), "status_id")
    joined = orders.join(_order_values(t), "purchase_order_id", "left")
    return joined.groupBy(names[F.col("status_id")].alias("status_name")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.sum("received_lines"), F.lit(0)).cast("bigint").alias("received_lines"),
        half_even(F.coalesce(F.sum("value"), F.lit(0)), 2).alias("value"),
    )


PURCHASE_ORDER_STATUS_SUMMARY_SQL = """
WITH v AS (SELECT purchase_order_id, COUNT(*) AS n, COUNT(date_received) AS r,
                  SUM(CAST(quantity * unit_cost AS DECIMAL(38,8))) AS value
           FROM purchase_order_details GROUP BY 1)
SELECT CASE po.status_id WHEN 0 THEN 'New' WHEN 1 THEN 'Submitted' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Closed' END
         AS status_name,
       COUNT(*) AS order_count, CAST(COALESCE(SUM(v.n), 0) AS BIGINT) AS line_count,
       CAST(COALESCE(SUM(v.r), 0) AS BIGINT) AS received_lines,
       CAST(round_even(COALESCE(SUM(v.value), 0), 2) AS DECIMAL(38,2)) AS value
FROM purchase_orders po LEFT JOIN v ON v.purchase_order_id = po.id
GROUP BY 1
"""


@job
def products_never_purchased(t: TableSet) -> DataFrame:
    """Products on no purchase line of an existing purchase order, by name.

    Written as an anti join: an outer join followed by an IS NULL test is not
    rewritten by the optimizer and would carry every matched row.
    """
    purchased = _lines_with_orders(t).select("product_id").distinct()
    return (
        t["products"]
        .select(F.col("id").alias("product_id"), "product_name", "reorder_level", "target_level")
        .join(purchased, "product_id", "left_anti")
        .orderBy(F.asc_nulls_last("product_name"), "product_id")
    )


PRODUCTS_NEVER_PURCHASED_SQL = """
SELECT p.id AS product_id, p.product_name, p.reorder_level, p.target_level
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM purchase_order_details d JOIN purchase_orders po ON d.purchase_order_id = po.id
                  WHERE d.product_id = p.id)
"""


@job
def supplier_product_coverage(t: TableSet) -> DataFrame:
    """Purchase lines per supplier and product, flagged by whether the product lists that supplier.

    Lines count when their purchase order exists and they name a product;
    ``listed`` is false for products bought from a supplier their supplier
    list does not name (or bought with no supplier on the order).
    """
    from ordersight.plans.products import product_supplier_pairs

    bought = (
        _lines_with_orders(t, "supplier_id")
        .where(F.col("product_id").isNotNull())
        .groupBy("supplier_id", "product_id")
        .agg(F.count(F.lit(1)).alias("purchase_lines"), F.sum("quantity").cast("decimal(38,4)").alias("quantity"))
    )
    listed = product_supplier_pairs(t).select("product_id", "supplier_id", F.lit(True).alias("listed"))
    return bought.join(listed, ["supplier_id", "product_id"], "left").select(
        "supplier_id", "product_id", "purchase_lines", "quantity", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def _coverage_sql() -> str:
    from ordersight.plans.products import PRODUCT_SUPPLIER_PAIRS_SQL

    return f"""
WITH pairs AS ({PRODUCT_SUPPLIER_PAIRS_SQL}),
b AS (SELECT po.supplier_id, d.product_id, COUNT(*) AS purchase_lines, CAST(SUM(d.quantity) AS DECIMAL(38,4)) AS quantity
      FROM purchase_order_details d JOIN purchase_orders po ON d.purchase_order_id = po.id
      WHERE d.product_id IS NOT NULL GROUP BY 1, 2)
SELECT b.supplier_id, b.product_id, b.purchase_lines, b.quantity,
       EXISTS (SELECT 1 FROM pairs WHERE pairs.product_id = b.product_id AND pairs.supplier_id = b.supplier_id) AS listed
FROM b
"""


SUPPLIER_PRODUCT_COVERAGE_SQL = _coverage_sql()


@job
def supplier_scorecard(t: TableSet, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Purchase value and punctuality of every supplier, with or without purchases.

    Lines are judged by calendar date against their order's expected date; those
    still to be received are overdue once that date has passed.
    """
    expected, received = F.to_date("expected_date"), F.to_date("date_received")
    sums = _lines_with_orders(t, "supplier_id", "expected_date").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(_line_value()).alias("spend"),
        F.count_if(received <= expected).alias("on_time_lines"),
        F.count_if(received > expected).alias("late_lines"),
        F.count_if(received.isNull() & (expected < F.lit(as_of))).alias("overdue_lines"),
    )
    suppliers = t["suppliers"].select(F.col("id").alias("supplier_id"), "company", "country_region")
    scored = suppliers.join(sums, "supplier_id", "left").na.fill(0, ["line_count", "on_time_lines", "late_lines", "overdue_lines"])
    judged = F.col("on_time_lines") + F.col("late_lines") + F.col("overdue_lines")
    return scored.select(
        "supplier_id", "company", "country_region", "line_count", half_even(F.coalesce("spend", F.lit(0)), 2).alias("spend"),
        "on_time_lines", "late_lines", "overdue_lines", ratio_half_even(F.col("on_time_lines"), judged, scale=0).alias("on_time_pct"),
    )


SUPPLIER_SCORECARD_SQL = """
WITH l AS (SELECT po.supplier_id, CAST(d.quantity * d.unit_cost AS DECIMAL(38,8)) AS value,
                  CAST(po.expected_date AS DATE) AS expected, CAST(d.date_received AS DATE) AS received
           FROM purchase_order_details d JOIN purchase_orders po ON d.purchase_order_id = po.id),
c AS (SELECT s.id AS supplier_id, s.company, s.country_region, COUNT(l.value) AS line_count,
             CAST(round_even(COALESCE(SUM(l.value), 0), 2) AS DECIMAL(38,2)) AS spend,
             COUNT(*) FILTER (received <= expected) AS on_time_lines, COUNT(*) FILTER (received > expected) AS late_lines,
             COUNT(*) FILTER (received IS NULL AND expected < DATE '2025-01-01') AS overdue_lines
      FROM suppliers s LEFT JOIN l ON l.supplier_id = s.id GROUP BY ALL)
SELECT *, round_even(CAST(100 * on_time_lines AS DECIMAL(18,6)) / nullif(on_time_lines + late_lines + overdue_lines, 0), 1) AS on_time_pct
FROM c
"""
