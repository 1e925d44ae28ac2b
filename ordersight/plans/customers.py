"""Customer jobs: activity per month, namesakes and revenue by collated country."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ordersight.functions.measures import display_name, half_even, month_key, ratio_half_even, whole_units
from ordersight.operators.running import rows_below
from ordersight.plans.common import LINES_SQL, NET_SQL, ORDERS_SQL, order_sums, orders, orders_with_sums
from ordersight.sources.tables import TableSet, job


@job
def monthly_active_customers(t: TableSet) -> DataFrame:
    """Distinct ordering customers, and first-time customers, per month (exact)."""
    placed = t["sales_orders"].where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_key("order_date").alias("month")
    )
    active = placed.distinct().groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))
    first = (
        placed.groupBy("customer_id")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    return active.join(first, "month", "left").select(
        "month", "active_customers", F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers")
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH o AS (SELECT customer_id, strftime(order_date, '%Y-%m') AS month FROM sales_orders
           WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS month FROM o GROUP BY 1)
SELECT a.month, a.active_customers, COALESCE(n.new_customers, 0) AS new_customers
FROM (SELECT month, COUNT(DISTINCT customer_id) AS active_customers FROM o GROUP BY 1) a
LEFT JOIN (SELECT month, COUNT(*) AS new_customers FROM f GROUP BY 1) n ON n.month = a.month
"""


@job
def approx_distinct_customers_by_month(t: TableSet, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per month, from HyperLogLog sketches.

    Each task builds one small sketch per month and only sketches cross the
    shuffle; repeated orders do not change a distinct count, so no
    de-duplication pass is needed. The relative standard error is `rsd`.
    """
    return (
        t["sales_orders"]
        .groupBy(month_key("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


@job
def customer_namesakes(t: TableSet) -> DataFrame:
    """Display names, compared as stored, held by two or more customer ids."""
    named = t["customers"].select("id", display_name().alias("customer_name")).where(
        F.col("customer_name").isNotNull()
    )
    return (
        named.groupBy("customer_name")
        .agg(F.count_distinct("id").alias("customer_count"), F.array_sort(F.collect_set("id")).alias("customer_ids"))
        .where(F.col("customer_count") >= 2)
    )


CUSTOMER_NAMESAKES_SQL = """
SELECT first_name || ' ' || last_name AS customer_name, COUNT(DISTINCT id) AS customer_count,
       list_sort(list(DISTINCT id)) AS customer_ids
FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
"""


def collation_key(text: str | None) -> str | None:
    """Text compared ignoring case, accents and trailing spaces.

    Canonical decomposition, combining marks removed, lower case, trailing
    spaces removed; leading spaces and punctuation are kept.
    """
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.lower().rstrip(" ")


@pandas_udf(StringType())
def _collation_keys(values: pd.Series) -> pd.Series:
    return values.map(collation_key, na_action="ignore")


@job
def country_revenue_collated(t: TableSet) -> DataFrame:
    """Revenue per customer country, spellings that differ only in case, accents or
    trailing spaces merged.

    Revenue is summed per stored spelling first; the collation key is then
    computed once per distinct spelling, so the Python helper sees a handful
    of values, never the orders.
    """
    per_customer = (
        orders_with_sums(t, "customer_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net").alias("net"))
    )
    countries = t["customers"].select(F.col("id").alias("customer_id"), "country_region")
    per_spelling = (
        per_customer.join(countries, "customer_id", "inner").groupBy("country_region").agg(F.sum("net").alias("net"))
    )
    keyed = per_spelling.withColumn("country_key", _collation_keys("country_region"))
    return keyed.groupBy("country_key").agg(
        whole_units(F.sum("net")).alias("revenue"), F.count(F.lit(1)).alias("spellings")
    )


COUNTRY_REVENUE_COLLATED_SQL = f"""
WITH s AS (
  SELECT c.country_region, SUM({NET_SQL}) AS net
  FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN customers c ON o.customer_id = c.id
  GROUP BY 1)
SELECT rtrim(lower(strip_accents(country_region)), ' ') AS country_key,
       CAST(round_even(SUM(net), 0) AS BIGINT) AS revenue, COUNT(*) AS spellings
FROM s GROUP BY 1
"""


@job
def customer_cohort_retention(t: TableSet) -> DataFrame:
    """Customers of each first-order month still ordering n months later.

    cohort = 'yyyy-MM' of a customer's first order; months_since = whole
    months from the cohort to the order month; active_customers = distinct
    customers of the cohort ordering then; cohort_size = customers in the
    cohort; retention_pct = 100 * active / size, half to even to 1 place.
    Orders with non-NULL customer_id count whether or not the customer exists.
    """
    months = (
        t["sales_orders"]
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = (
        months.join(first, "customer_id", "inner")
        .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
        .groupBy("cohort", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort", "inner").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        "months_since",
        "active_customers",
        "cohort_size",
        ratio_half_even(
            F.col("active_customers").cast("decimal(38,0)"), F.col("cohort_size").cast("decimal(38,0)"), scale=0
        ).alias("retention_pct"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM sales_orders
           WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY 1),
a AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
             COUNT(*) AS active_customers
      FROM m JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(a.cohort, '%Y-%m') AS cohort, a.months_since, a.active_customers, s.cohort_size,
       round_even(100.0 * a.active_customers / s.cohort_size, 1) AS retention_pct
FROM a JOIN s USING (cohort)
"""


@job
def customer_rfm_scores(t: TableSet) -> DataFrame:
    """Every ordering customer scored from 1 to 5 by latest order, number of orders and revenue.

    A score tells which fifth of all customers has lower values; equal values score alike.
    """
    sums = order_sums(t).select("order_id", "net")
    placed = orders(t, "customer_id", "order_date").where("customer_id IS NOT NULL").join(sums, "order_id", "left")
    totals = placed.groupBy("customer_id").agg(
        F.to_date(F.max("order_date")).alias("last_order"), F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,12)").alias("net"),
    )
    known = totals.join(t["customers"].select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    scored = known.withColumn("n", known.agg(F.count(F.lit(1))).scalar())
    for value, name in (("last_order", "recency_score"), ("order_count", "frequency_score"), ("net", "revenue_score")):
        scored = rows_below(scored, value, "below").withColumn(name, F.expr("int(1 + 5 * below div n)")).drop("below")
    return scored.select(
        "customer_id", "last_order", "order_count", half_even(F.col("net"), 2).alias("revenue"), "recency_score", "frequency_score", "revenue_score"
    )


CUSTOMER_RFM_SCORES_SQL = f"""
WITH l AS (SELECT order_id, SUM({NET_SQL}) AS net FROM {LINES_SQL} GROUP BY order_id),
c AS (SELECT o.customer_id, CAST(MAX(o.order_date) AS DATE) AS last_order, COUNT(*) AS order_count, COALESCE(SUM(l.net), 0) AS net
      FROM {ORDERS_SQL} o LEFT JOIN l ON l.order_id = o.id WHERE o.customer_id IN (SELECT id FROM customers) GROUP BY 1)
SELECT customer_id, last_order, order_count, CAST(round_even(net, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM c
"""
