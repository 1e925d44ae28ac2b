"""Fulfilment jobs: carriers, order totals, invoicing, backlog and payment.

All of them work on orders, one row per order id; lines enter only as their
per-order sums from ``plans.common``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import day_span, half_even, half_up, mean_half_up, month_key
from ordersight.plans.common import LINES_SQL, NET_SQL, ORDERS_SQL, order_sums, orders
from ordersight.sources.tables import TableSet, job

MONEY = "decimal(19,4)"


def _shippers(t: TableSet) -> DataFrame:
    return t["shippers"].select(F.col("id").alias("shipper_id"), "company")


@job
def shipper_usage(t: TableSet) -> DataFrame:
    """Orders per carrier id, shipped or not, with mean and total shipping fee."""
    per_carrier = (
        orders(t, "shipper_id", "shipping_fee")
        .where(F.col("shipper_id").isNotNull())
        .groupBy("shipper_id")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.sum("shipping_fee").alias("fees"),
            F.count("shipping_fee").alias("priced"),
        )
    )
    return (
        per_carrier.join(_shippers(t), "shipper_id", "inner")
        .select(
            "shipper_id",
            "company",
            "shipment_count",
            mean_half_up(F.col("fees"), F.col("priced"), 2, scale=4).alias("avg_fee"),
            half_up(F.col("fees"), 2).cast("double").alias("total_fee"),
        )
        .orderBy(F.desc("shipment_count"), "shipper_id")
    )


SHIPPER_USAGE_SQL = f"""
WITH o AS (SELECT shipper_id, shipping_fee FROM {ORDERS_SQL}),
s AS (SELECT sh.id AS shipper_id, sh.company, COUNT(*) AS shipment_count,
             CAST(SUM(o.shipping_fee) * 10000 AS HUGEINT) AS fees, COUNT(o.shipping_fee) AS priced,
             SUM(o.shipping_fee) AS total
      FROM o JOIN shippers sh ON o.shipper_id = sh.id GROUP BY sh.id, sh.company)
SELECT shipper_id, company, shipment_count,
       CASE WHEN priced = 0 THEN NULL
            ELSE sign(fees) * ((2 * abs(fees) * 100 + priced * 10000) // (2 * priced * 10000)) / 100.0 END AS avg_fee,
       CAST(round(total, 2) AS DOUBLE) AS total_fee
FROM s
"""


def _shipped_days(t: TableSet) -> DataFrame:
    """Distinct shipped orders of known carriers with their calendar days to shipment."""
    shipped = orders(t, "shipper_id", "order_date", "shipped_date").where(F.col("shipped_date").isNotNull())
    return shipped.join(_shippers(t), "shipper_id", "inner").withColumn(
        "days", day_span("shipped_date", "order_date")
    )


@job
def shipper_lead_time(t: TableSet) -> DataFrame:
    """Mean calendar days from order to shipment per carrier company name, slowest first."""
    sums = _shipped_days(t).groupBy("company").agg(F.sum("days").alias("days"), F.count(F.lit(1)).alias("n"))
    return sums.select("company", mean_half_up(F.col("days"), F.col("n"), 1).alias("avg_days")).orderBy(
        F.desc("avg_days"), "company"
    )


SHIPPER_LEAD_TIME_SQL = f"""
WITH d AS (SELECT sh.company, date_diff('day', CAST(o.order_date AS DATE), CAST(o.shipped_date AS DATE)) AS days
           FROM {ORDERS_SQL} o JOIN shippers sh ON o.shipper_id = sh.id WHERE o.shipped_date IS NOT NULL)
SELECT company, sign(SUM(days)) * ((2 * abs(SUM(days)) * 10 + COUNT(*)) // (2 * COUNT(*))) / 10.0 AS avg_days
FROM d GROUP BY company
"""


@job
def approx_lead_time_quantiles(t: TableSet, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to shipment per carrier.

    ``percentile_approx`` keeps a mergeable quantile summary per carrier in
    each task, so the shuffle carries summaries, not orders; its rank error
    is 1/accuracy of the carrier's orders.
    """
    return (
        _shipped_days(t)
        .groupBy("shipper_id", "company")
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "shipper_id",
            "company",
            "shipped_orders",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


def _order_money(t: TableSet) -> DataFrame:
    """Every distinct order with its line sums (NULL without lines) and charges."""
    return orders(t, "shipping_fee", "taxes", "status_id").join(order_sums(t), "order_id", "left")


def _totals(df: DataFrame) -> DataFrame:
    goods = F.coalesce(F.col("net"), F.lit(0))
    fee = F.coalesce(F.col("shipping_fee"), F.lit(0).cast(MONEY))
    taxes = F.coalesce(F.col("taxes"), F.lit(0).cast(MONEY))
    return df.withColumns(
        {
            "goods": half_even(goods, 2),
            "fee": fee.cast(MONEY),
            "tax": taxes.cast(MONEY),
            "total": half_even(goods.cast("decimal(36,12)") + (fee + taxes), 2),
        }
    )


@job
def order_totals(t: TableSet) -> DataFrame:
    """Per order: line count, units, goods after discount, fees and grand total."""
    return _totals(_order_money(t)).select(
        "order_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("decimal(38,4)").alias("quantity"),
        "goods",
        F.col("fee").alias("shipping_fee"),
        F.col("tax").alias("taxes"),
        "total",
    )


_ORDER_TOTALS_CTE = f"""
WITH o AS (SELECT id, shipping_fee, taxes, status_id FROM {ORDERS_SQL}),
s AS (SELECT order_id, COUNT(*) AS line_count, SUM(quantity) AS quantity, SUM({NET_SQL}) AS net
      FROM {LINES_SQL} GROUP BY order_id),
tot AS (
  SELECT o.id AS order_id, o.status_id, COALESCE(s.line_count, 0) AS line_count,
         CAST(COALESCE(s.quantity, 0) AS DECIMAL(38,4)) AS quantity,
         CAST(round_even(COALESCE(s.net, 0), 2) AS DECIMAL(38,2)) AS goods,
         CAST(COALESCE(o.shipping_fee, 0) AS DECIMAL(19,4)) AS shipping_fee,
         CAST(COALESCE(o.taxes, 0) AS DECIMAL(19,4)) AS taxes,
         CAST(round_even(COALESCE(s.net, 0) + COALESCE(o.shipping_fee, 0) + COALESCE(o.taxes, 0), 2)
              AS DECIMAL(38,2)) AS total
  FROM o LEFT JOIN s ON s.order_id = o.id)
"""

ORDER_TOTALS_SQL = _ORDER_TOTALS_CTE + """
SELECT order_id, line_count, quantity, goods, shipping_fee, taxes, total FROM tot
"""


@job
def invoice_reconciliation(t: TableSet) -> DataFrame:
    """Orders (status 1 or more) whose invoiced amount differs from their total or is missing,
    and invoiced order ids with no order."""
    invoiced = (
        t["invoices"]
        .distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount_due").cast("decimal(38,4)").alias("invoiced"))
    )
    totals = _totals(_order_money(t)).select("order_id", "status_id", "total", F.lit(True).alias("known"))
    joined = totals.join(invoiced, "order_id", "full")
    status = (
        F.when(F.col("known").isNull(), F.lit("unknown_order"))
        .when(~F.coalesce(F.col("status_id") >= 1, F.lit(False)), F.lit(None))
        .when(F.col("invoiced").isNull(), F.lit("not_invoiced"))
        .when(F.col("invoiced") != F.col("total"), F.lit("mismatch"))
    )
    flagged = joined.withColumn("status", status).where(F.col("status").isNotNull())
    return flagged.select(
        "order_id",
        "total",
        "invoiced",
        F.when(F.col("status") == "mismatch", F.col("invoiced") - F.col("total"))
        .cast("decimal(38,4)")
        .alias("difference"),
        "status",
    )


INVOICE_RECONCILIATION_SQL = _ORDER_TOTALS_CTE + """,
inv AS (SELECT order_id, CAST(SUM(amount_due) AS DECIMAL(38,4)) AS invoiced
        FROM (SELECT DISTINCT * FROM invoices) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT tot.order_id, tot.total, inv.invoiced,
       CASE WHEN inv.invoiced IS NOT NULL AND inv.invoiced <> tot.total
            THEN CAST(inv.invoiced - tot.total AS DECIMAL(38,4)) END AS difference,
       CASE WHEN inv.invoiced IS NULL THEN 'not_invoiced' ELSE 'mismatch' END AS status
FROM tot LEFT JOIN inv ON inv.order_id = tot.order_id
WHERE tot.status_id >= 1 AND (inv.invoiced IS NULL OR inv.invoiced <> tot.total)
UNION ALL
SELECT inv.order_id, NULL, inv.invoiced, NULL, 'unknown_order'
FROM inv WHERE inv.order_id NOT IN (SELECT order_id FROM tot)
"""

AS_OF = dt.date(2025, 1, 1)


@job
def open_order_backlog(t: TableSet, as_of: dt.date = AS_OF) -> DataFrame:
    """Unshipped, unclosed orders placed by `as_of`, with age in days, oldest first."""
    day = F.lit(as_of)
    open_orders = orders(t, "customer_id", "order_date", "shipped_date", "status_id").where(
        F.col("shipped_date").isNull()
        & ~F.col("status_id").eqNullSafe(3)
        & (F.to_date("order_date") <= day)
    )
    with_lines = open_orders.join(order_sums(t), "order_id", "left")
    return with_lines.select(
        "order_id",
        "customer_id",
        "order_date",
        F.datediff(day, F.to_date("order_date")).cast("int").alias("age_days"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("open_lines"),
        half_even(F.coalesce(F.col("net"), F.lit(0)), 2).alias("goods"),
    ).orderBy(F.desc("age_days"), "order_id")


OPEN_ORDER_BACKLOG_SQL = f"""
WITH s AS (SELECT order_id, COUNT(*) AS n, SUM({NET_SQL}) AS net FROM {LINES_SQL} GROUP BY order_id)
SELECT o.id AS order_id, o.customer_id, o.order_date,
       CAST(date_diff('day', CAST(o.order_date AS DATE), DATE '2025-01-01') AS INTEGER) AS age_days,
       COALESCE(s.n, 0) AS open_lines, CAST(round_even(COALESCE(s.net, 0), 2) AS DECIMAL(38,2)) AS goods
FROM {ORDERS_SQL} o LEFT JOIN s ON s.order_id = o.id
WHERE o.shipped_date IS NULL AND o.status_id IS DISTINCT FROM 3 AND CAST(o.order_date AS DATE) <= DATE '2025-01-01'
"""


@job
def orders_without_lines(t: TableSet) -> DataFrame:
    """Distinct orders that no order line refers to."""
    referenced = t["order_details"].select("order_id").distinct()
    return orders(t, "customer_id", "order_date", "status_id").join(referenced, "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = f"""
SELECT id AS order_id, customer_id, order_date, status_id FROM {ORDERS_SQL}
WHERE id NOT IN (SELECT order_id FROM order_details)
"""


@job
def overdue_invoices(t: TableSet, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct invoice rows due before `as_of` whose order is still unpaid."""
    day = F.lit(as_of)
    unpaid = t["sales_orders"].where(F.col("paid_date").isNull()).select(F.col("id").alias("order_id"))
    due = (
        t["invoices"]
        .distinct()
        .where(F.col("due_date").isNotNull() & (F.to_date("due_date") < day))
        .join(unpaid, "order_id", "left_semi")
    )
    return due.select(
        F.col("id").alias("invoice_id"),
        "order_id",
        "due_date",
        "amount_due",
        F.datediff(day, F.to_date("due_date")).cast("int").alias("days_overdue"),
    )


OVERDUE_INVOICES_SQL = """
SELECT i.id AS invoice_id, i.order_id, i.due_date, i.amount_due,
       CAST(date_diff('day', CAST(i.due_date AS DATE), DATE '2025-01-01') AS INTEGER) AS days_overdue
FROM (SELECT DISTINCT * FROM invoices) i
WHERE i.due_date IS NOT NULL AND CAST(i.due_date AS DATE) < DATE '2025-01-01'
  AND i.order_id IN (SELECT id FROM sales_orders WHERE paid_date IS NULL)
"""


@job
def shipping_fee_by_month(t: TableSet) -> DataFrame:
    """Orders, shipping fees and taxes charged per month of order."""
    return (
        orders(t, "order_date", "shipping_fee", "taxes")
        .groupBy(month_key("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            half_up(F.sum("shipping_fee"), 2).alias("shipping_fee"),
            half_up(F.sum("taxes"), 2).alias("taxes"),
        )
    )


SHIPPING_FEE_BY_MONTH_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS order_count,
       CAST(round(SUM(shipping_fee), 2) AS DECIMAL(38,2)) AS shipping_fee,
       CAST(round(SUM(taxes), 2) AS DECIMAL(38,2)) AS taxes
FROM {ORDERS_SQL} GROUP BY 1
"""


# Aging buckets of unpaid invoices: label and the largest number of days past due it holds.
AGING_BUCKETS = (("current", 0), ("1-30", 30), ("31-60", 60), ("61-90", 90), ("over 90", None))


def _bucket(days: F.Column) -> F.Column:
    expr = None
    for label, upper in AGING_BUCKETS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = (F.when(days <= upper, F.lit(label)) if expr is None else expr.when(days <= upper, F.lit(label)))
    return expr


@job
def invoice_aging_buckets(t: TableSet, as_of: dt.date = AS_OF) -> DataFrame:
    """Invoices of unpaid orders by days past due on `as_of`: count and amount per aging bucket.

    Identical invoice copies count once; invoices without a due date are left out.
    """
    day = F.lit(as_of)
    unpaid = t["sales_orders"].where(F.col("paid_date").isNull()).select(F.col("id").alias("order_id"))
    due = (
        t["invoices"]
        .distinct()
        .where(F.col("due_date").isNotNull())
        .join(unpaid, "order_id", "left_semi")
        .withColumn("days", F.datediff(day, F.to_date("due_date")))
    )
    return due.groupBy(_bucket(F.col("days")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount_due").cast("decimal(38,4)").alias("amount_due"),
    )


INVOICE_AGING_BUCKETS_SQL = """
WITH d AS (SELECT i.amount_due, date_diff('day', CAST(i.due_date AS DATE), DATE '2025-01-01') AS days
           FROM (SELECT DISTINCT * FROM invoices) i
           WHERE i.due_date IS NOT NULL AND i.order_id IN (SELECT id FROM sales_orders WHERE paid_date IS NULL))
SELECT CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       COUNT(*) AS invoice_count, CAST(SUM(amount_due) AS DECIMAL(38,4)) AS amount_due
FROM d GROUP BY 1
"""
