"""Demand forecasts per product and month, for purchasing to plan ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersight.functions.measures import month_key
from ordersight.plans.common import LINES_SQL, ORDERS_SQL, lines, orders
from ordersight.sources.tables import TableSet, job

# A forecast is the mean of this many months before.
MONTHS_BEFORE = 12
FIRST_MONTH, LAST_MONTH = "2024-01", "2024-12"


@job
def demand_forecast(t: TableSet, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Units expected and units sold for every product and month from `first` to `last`.

    The forecast is the mean of the twelve months before, those without sales
    included, so orders of the month itself or later never change it. Single
    months vary too much to follow the latest one.
    """
    sold = lines(t, "order_id", "product_id", "quantity").join(orders(t, "order_date"), "order_id")
    sold = sold.groupBy("product_id", month_key("order_date").alias("month")).agg(F.sum("quantity").alias("units"))
    earliest = f"add_months(DATE '{first}-01', -{MONTHS_BEFORE})"
    months = F.explode(F.expr(f"transform(sequence({earliest}, DATE '{last}-01', INTERVAL 1 MONTH), d -> date_format(d, 'yyyy-MM'))"))
    calendar = t["products"].select(F.col("id").alias("product_id")).distinct().withColumn("month", months)
    filled = calendar.join(sold, ["product_id", "month"], "left").withColumn("actual_units", F.coalesce("units", F.lit(0)).cast("decimal(38,4)"))
    before = Window.partitionBy("product_id").orderBy("month").rowsBetween(-MONTHS_BEFORE, -1)
    expected = filled.withColumn("forecast_units", F.greatest(F.sum("actual_units").over(before).cast("double") / MONTHS_BEFORE, F.lit(0.0)))
    return expected.where(F.col("month") >= first).select("product_id", "month", "forecast_units", "actual_units")


DEMAND_FORECAST_SQL = f"""
WITH s AS (SELECT d.product_id, date_trunc('month', o.order_date) AS month, SUM(d.quantity) AS units
           FROM {LINES_SQL} d JOIN {ORDERS_SQL} o ON o.id = d.order_id GROUP BY ALL),
c AS (SELECT p.id AS product_id, m.month FROM (SELECT DISTINCT id FROM products) p,
             (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month) m)
SELECT c.product_id, strftime(c.month, '%Y-%m') AS month,
       CAST(COALESCE(SUM(s.units) FILTER (s.month < c.month), 0) AS DOUBLE) / 12 AS forecast_units,
       CAST(COALESCE(SUM(s.units) FILTER (s.month = c.month), 0) AS DECIMAL(38,4)) AS actual_units
FROM c LEFT JOIN s ON s.product_id = c.product_id AND s.month BETWEEN c.month - INTERVAL 12 MONTH AND c.month
GROUP BY c.product_id, c.month
"""
