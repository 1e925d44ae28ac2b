"""The report's conclusions, computed: the peak month, its driver, and the trend after it.

Everything here starts from the monthly revenue aggregate, whose size is the
number of months, so the unpartitioned windows below run on a bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersight.functions.measures import month_key, ratio_half_even, whole_units
from ordersight.plans.common import LINES_SQL, NET_SQL, ORDERS_SQL, orders, priced_lines
from ordersight.plans.sales import _monthly_sums
from ordersight.sources.tables import TableSet, job


def _peak(monthly: DataFrame) -> DataFrame:
    """The month with the largest unrounded revenue; ties go to the earlier month."""
    return monthly.where(F.col("net").isNotNull()).orderBy(F.desc("net"), "month").limit(1)


@job
def peak_month_driver(t: TableSet) -> DataFrame:
    """The best month and the product name that earned most in it."""
    peak = _peak(_monthly_sums(t)).select(F.struct("month", "net").alias("peak")).scalar()
    in_peak = orders(t, "order_date").withColumn("peak", peak).where(month_key("order_date") == F.col("peak.month"))
    by_name = (
        priced_lines(t, "order_id", "product_id")
        .join(in_peak, "order_id", "left_semi")
        .join(t["products"].select(F.col("id").alias("product_id"), "product_name"), "product_id", "inner")
        .groupBy("product_name")
        .agg(F.sum("net").alias("product_net"))
        .where(F.col("product_net").isNotNull())
        .orderBy(F.desc("product_net"), F.asc_nulls_last("product_name"))
        .limit(1)
    )
    row = by_name.withColumn("peak", peak).select(
        F.col("peak.month").alias("month"), F.col("peak.net").alias("net"), "product_name", "product_net"
    )
    return row.select(
        "month",
        whole_units(F.col("net")).alias("revenue"),
        "product_name",
        whole_units(F.col("product_net")).alias("product_revenue"),
        ratio_half_even(F.col("product_net"), F.col("net")).alias("share_pct"),
    )


PEAK_MONTH_DRIVER_SQL = f"""
WITH l AS (SELECT l.product_id, strftime(o.order_date, '%Y-%m') AS month, {NET_SQL} AS net
           FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id),
m AS (SELECT month, SUM(net) AS net FROM l GROUP BY 1 HAVING SUM(net) IS NOT NULL ORDER BY net DESC, month LIMIT 1),
p AS (SELECT p.product_name, SUM(l.net) AS pnet FROM l JOIN products p ON l.product_id = p.id
      WHERE l.month = (SELECT month FROM m) GROUP BY 1 HAVING SUM(l.net) IS NOT NULL
      ORDER BY pnet DESC, product_name ASC NULLS LAST LIMIT 1)
SELECT m.month, CAST(round_even(m.net, 0) AS BIGINT) AS revenue, p.product_name,
       CAST(round_even(p.pnet, 0) AS BIGINT) AS product_revenue, round_even(100 * p.pnet / m.net, 1) AS share_pct
FROM m, p
"""


@job
def post_peak_trend(t: TableSet) -> DataFrame:
    """Each month after the peak against the previous month with sales and against the peak."""
    in_order = Window.orderBy("month")
    every = Window.partitionBy()
    compared = (
        _monthly_sums(t)
        .withColumn("prev", F.lag("net").over(in_order))
        .withColumn("peak_net", F.max("net").over(every))
        .withColumn("peak_month", F.min(F.when(F.col("net") == F.col("peak_net"), F.col("month"))).over(every))
    )
    after = compared.where(F.col("month") > F.col("peak_month"))
    return after.select(
        "month",
        whole_units(F.col("net")).alias("revenue"),
        whole_units(F.col("net") - F.col("prev")).alias("change"),
        ratio_half_even(F.col("net"), F.col("peak_net")).alias("pct_of_peak"),
    )


POST_PEAK_TREND_SQL = f"""
WITH m AS (SELECT strftime(o.order_date, '%Y-%m') AS month, SUM({NET_SQL}) AS net
           FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id GROUP BY 1),
pk AS (SELECT month, net FROM m WHERE net IS NOT NULL ORDER BY net DESC, month LIMIT 1),
w AS (SELECT month, net, lag(net) OVER (ORDER BY month) AS prev FROM m)
SELECT w.month, CAST(round_even(w.net, 0) AS BIGINT) AS revenue, CAST(round_even(w.net - w.prev, 0) AS BIGINT) AS change,
       round_even(100 * w.net / pk.net, 1) AS pct_of_peak
FROM w, pk WHERE w.month > pk.month
"""
