"""Revenue jobs: who bought, who sold, and when.

Revenue is always the exact sum of discounted line amounts, rounded half to
even to whole units only on output. Copies of an order or line id count once.
Lines reach customers and employees through their order; lines are summed per
order first (see ``plans.common``), so joins run on orders, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersight.functions.measures import (
    display_name,
    mean_half_up,
    month_key,
    ratio_half_even,
    whole_units,
)
from ordersight.plans.common import (
    LINES_SQL,
    NET_SQL,
    ORDERS_SQL,
    order_sums,
    orders,
    orders_with_sums,
    priced_lines,
)
from ordersight.sources.tables import TableSet, job


def _customer_sums(t: TableSet) -> DataFrame:
    """Unrounded net per customer id found on orders that have lines."""
    return (
        orders_with_sums(t, "customer_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net").alias("net"))
    )


def _with_customer_names(sums: DataFrame, t: TableSet, *extra: str) -> DataFrame:
    people = t["customers"].select(
        F.col("id").alias("customer_id"), display_name().alias("customer_name"), *extra
    )
    return sums.join(people, "customer_id", "inner")


@job
def customer_revenue(t: TableSet) -> DataFrame:
    """Discounted revenue per customer id, whole units, largest first."""
    named = _with_customer_names(_customer_sums(t), t)
    return named.select("customer_id", "customer_name", whole_units(F.col("net")).alias("revenue")).orderBy(
        F.desc_nulls_last("revenue"), "customer_id"
    )


CUSTOMER_REVENUE_SQL = f"""
SELECT c.id AS customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN customers c ON o.customer_id = c.id
GROUP BY c.id, c.first_name, c.last_name
"""


@job
def top_customers(t: TableSet, n: int = 5) -> DataFrame:
    """The n customers with the highest rounded revenue; ties to the lower id."""
    ranked = _with_customer_names(_customer_sums(t), t).select(
        "customer_id", "customer_name", whole_units(F.col("net")).alias("revenue")
    )
    return ranked.orderBy(F.desc_nulls_last("revenue"), "customer_id").limit(n)


TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_REVENUE_SQL}) ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 5
"""


@job
def employee_sales(t: TableSet) -> DataFrame:
    """Orders with lines and discounted revenue per employee, largest first."""
    sums = (
        orders_with_sums(t, "employee_id")
        .where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net"))
    )
    staff = t["employees"].select(F.col("id").alias("employee_id"), display_name().alias("employee_name"))
    return (
        sums.join(staff, "employee_id", "inner")
        .select("employee_id", "employee_name", "order_count", whole_units(F.col("net")).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), "employee_id")
    )


EMPLOYEE_SALES_SQL = f"""
SELECT e.id AS employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       COUNT(DISTINCT o.id) AS order_count,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN employees e ON o.employee_id = e.id
GROUP BY e.id, e.first_name, e.last_name
"""


def _monthly_sums(t: TableSet) -> DataFrame:
    """Unrounded net per 'yyyy-MM' month of order_date, for months with lines."""
    return (
        orders_with_sums(t, "order_date")
        .groupBy(month_key("order_date").alias("month"))
        .agg(F.sum("net").alias("net"))
    )


@job
def monthly_revenue(t: TableSet) -> DataFrame:
    """Discounted revenue per year-month, in time order; months without lines absent."""
    return _monthly_sums(t).select("month", whole_units(F.col("net")).alias("revenue")).orderBy("month")


MONTHLY_REVENUE_SQL = f"""
SELECT strftime(o.order_date, '%Y-%m') AS month, CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id
GROUP BY 1
"""


@job
def revenue_by_month_name(t: TableSet) -> DataFrame:
    """Discounted revenue per calendar year and full English month name."""
    return (
        orders_with_sums(t, "order_date")
        .groupBy(
            F.year("order_date").alias("year"),
            F.date_format("order_date", "MMMM").alias("month_name"),
        )
        .agg(whole_units(F.sum("net")).alias("revenue"))
    )


REVENUE_BY_MONTH_NAME_SQL = f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS year, monthname(o.order_date) AS month_name,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id
GROUP BY 1, 2
"""


@job
def sales_kpis(t: TableSet) -> DataFrame:
    """Headline totals over all distinct lines: revenue and units; NULLs when empty."""
    return priced_lines(t).agg(
        whole_units(F.sum("net")).alias("revenue"),
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
    )


SALES_KPIS_SQL = f"""
SELECT CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue,
       CAST(SUM(quantity) AS DECIMAL(38,4)) AS quantity
FROM {LINES_SQL}
"""


@job
def customer_monthly_revenue(t: TableSet) -> DataFrame:
    """Discounted revenue per customer id and month of order."""
    sums = (
        orders_with_sums(t, "customer_id", "order_date")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_key("order_date").alias("month"))
        .agg(F.sum("net").alias("net"))
    )
    known = t["customers"].select(F.col("id").alias("customer_id"))
    return sums.join(known, "customer_id", "left_semi").select(
        "customer_id", "month", whole_units(F.col("net")).alias("revenue")
    )


CUSTOMER_MONTHLY_REVENUE_SQL = f"""
SELECT c.id AS customer_id, strftime(o.order_date, '%Y-%m') AS month,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN customers c ON o.customer_id = c.id
GROUP BY 1, 2
"""


@job
def employee_monthly_revenue(t: TableSet) -> DataFrame:
    """Orders with lines and discounted revenue per employee id and month."""
    sums = (
        orders_with_sums(t, "employee_id", "order_date")
        .where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", month_key("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net"))
    )
    known = t["employees"].select(F.col("id").alias("employee_id"))
    return sums.join(known, "employee_id", "left_semi").select(
        "employee_id", "month", "order_count", whole_units(F.col("net")).alias("revenue")
    )


EMPLOYEE_MONTHLY_REVENUE_SQL = f"""
SELECT e.id AS employee_id, strftime(o.order_date, '%Y-%m') AS month, COUNT(DISTINCT o.id) AS order_count,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN employees e ON o.employee_id = e.id
GROUP BY 1, 2
"""


@job
def discount_impact_by_month(t: TableSet) -> DataFrame:
    """Gross value, discount given and net revenue per month, over priced lines."""
    priced = priced_lines(t, "order_id").where(F.col("unit_price").isNotNull())
    per_order = priced.groupBy("order_id").agg(
        F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(27,8)")).alias("gross"),
        F.sum("net").alias("net"),
        F.count_if(F.col("discount") > 0).alias("discounted_lines"),
    )
    monthly = (
        per_order.join(orders(t, "order_date"), "order_id", "inner")
        .groupBy(month_key("order_date").alias("month"))
        .agg(F.sum("gross").alias("gross"), F.sum("net").alias("net"), F.sum("discounted_lines").alias("dl"))
    )
    return monthly.select(
        "month",
        whole_units(F.col("gross")).alias("gross"),
        whole_units(F.col("gross") - F.col("net")).alias("discount_given"),
        whole_units(F.col("net")).alias("net"),
        F.col("dl").cast("bigint").alias("discounted_lines"),
    )


DISCOUNT_IMPACT_BY_MONTH_SQL = f"""
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(round_even(SUM(CAST(quantity * unit_price AS DECIMAL(27,8))), 0) AS BIGINT) AS gross,
       CAST(round_even(SUM(CAST(quantity * unit_price AS DECIMAL(27,8))) - SUM({NET_SQL}), 0) AS BIGINT)
         AS discount_given,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS net,
       COUNT(*) FILTER (WHERE discount > 0) AS discounted_lines
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id
WHERE l.unit_price IS NOT NULL
GROUP BY 1
"""

# Order status codes and their names.
ORDER_STATUS_NAMES = {0: "New", 1: "Invoiced", 2: "Shipped", 3: "Closed"}


def _status_name(code: str, names: dict[int, str]) -> F.Column:
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return mapping[F.col(code).cast("int")]


@job
def order_status_summary(t: TableSet) -> DataFrame:
    """Orders (with or without lines) and discounted revenue per order status name."""
    per_order = orders(t, "status_id").join(order_sums(t).select("order_id", "net"), "order_id", "left")
    return (
        per_order.groupBy(_status_name("status_id", ORDER_STATUS_NAMES).alias("status_name"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net"))
        .select("status_name", "order_count", whole_units(F.col("net")).alias("revenue"))
    )


ORDER_STATUS_SUMMARY_SQL = f"""
WITH o AS (SELECT id, status_id FROM {ORDERS_SQL}),
     s AS (SELECT order_id, SUM({NET_SQL}) AS net FROM {LINES_SQL} GROUP BY order_id)
SELECT CASE o.status_id WHEN 0 THEN 'New' WHEN 1 THEN 'Invoiced' WHEN 2 THEN 'Shipped' WHEN 3 THEN 'Closed' END
         AS status_name,
       COUNT(*) AS order_count, CAST(round_even(SUM(s.net), 0) AS BIGINT) AS revenue
FROM o LEFT JOIN s ON s.order_id = o.id
GROUP BY 1
"""


@job
def customer_lifetime_summary(t: TableSet) -> DataFrame:
    """Per customer with orders: first and last order, orders placed, lifetime revenue."""
    per_order = orders(t, "customer_id", "order_date").join(
        order_sums(t).select("order_id", "net"), "order_id", "left"
    )
    sums = (
        per_order.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("net").alias("net"),
        )
    )
    known = t["customers"].select(F.col("id").alias("customer_id"))
    return sums.join(known, "customer_id", "left_semi").select(
        "customer_id", "first_order", "last_order", "order_count", whole_units(F.col("net")).alias("revenue")
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH o AS (SELECT id, customer_id, order_date FROM {ORDERS_SQL}),
     s AS (SELECT order_id, SUM({NET_SQL}) AS net FROM {LINES_SQL} GROUP BY order_id)
SELECT c.id AS customer_id, MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order,
       COUNT(*) AS order_count, CAST(round_even(SUM(s.net), 0) AS BIGINT) AS revenue
FROM o JOIN customers c ON o.customer_id = c.id LEFT JOIN s ON s.order_id = o.id
GROUP BY c.id
"""


@job
def revenue_year_over_year(t: TableSet) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth."""
    monthly = _monthly_sums(t)
    prior = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 12), "yyyy-MM").alias("month"),
        F.col("net").alias("prior_net"),
    )
    return monthly.join(prior, "month", "left").select(
        "month",
        whole_units(F.col("net")).alias("revenue"),
        whole_units(F.col("prior_net")).alias("prior_revenue"),
        ratio_half_even(F.col("net") - F.col("prior_net"), F.col("prior_net")).alias("growth_pct"),
    )


REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, SUM({NET_SQL}) AS net
  FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id GROUP BY 1)
SELECT m.month, CAST(round_even(m.net, 0) AS BIGINT) AS revenue,
       CAST(round_even(p.net, 0) AS BIGINT) AS prior_revenue,
       CASE WHEN p.net IS NULL OR p.net = 0 THEN NULL
            ELSE round_even(100 * (m.net - p.net) / p.net, 1) END AS growth_pct
FROM m LEFT JOIN m p
  ON p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 YEAR, '%Y-%m')
"""


@job
def top_customers_per_country(t: TableSet, n: int = 3) -> DataFrame:
    """The n customers with most discounted revenue in each country as stored.

    Ranking is a window per country with a row-number limit; Spark computes
    a partial top-n per country inside each task before the shuffle, so a
    country holding most customers still sends only n rows per task.
    """
    sums = _customer_sums(t).where(F.col("net").isNotNull())
    named = _with_customer_names(sums, t, "country_region")
    w = Window.partitionBy("country_region").orderBy(F.desc("net"), "customer_id")
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "country_region",
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        whole_units(F.col("net")).alias("revenue"),
    )


TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH s AS (
  SELECT c.id, c.country_region, c.first_name || ' ' || c.last_name AS customer_name, SUM({NET_SQL}) AS net
  FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN customers c ON o.customer_id = c.id
  GROUP BY c.id, c.country_region, c.first_name, c.last_name HAVING SUM({NET_SQL}) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_region ORDER BY net DESC, id) AS rank FROM s)
SELECT country_region, CAST(rank AS INTEGER) AS rank, id AS customer_id, customer_name,
       CAST(round_even(net, 0) AS BIGINT) AS revenue
FROM r WHERE rank <= 3
"""


@job
def customer_concentration(t: TableSet, k: int = 2) -> DataFrame:
    """Share of all revenue held by the k customers with the largest unrounded revenue."""
    top = (
        _customer_sums(t)
        .join(t["customers"].select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
        .where(F.col("net").isNotNull())
        .orderBy(F.desc("net"), "customer_id")
        .limit(k)
        .agg(F.sum("net").alias("top"))
    )
    total = order_sums(t).agg(F.sum("net").alias("total"))
    row = top.withColumn("total", total.scalar())
    return row.select(
        F.lit(k).cast("int").alias("k"),
        whole_units(F.col("top")).alias("top_revenue"),
        whole_units(F.col("total")).alias("total_revenue"),
        ratio_half_even(F.col("top"), F.col("total")).alias("share_pct"),
    )


CUSTOMER_CONCENTRATION_SQL = f"""
WITH s AS (
  SELECT c.id, SUM({NET_SQL}) AS net
  FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN customers c ON o.customer_id = c.id
  GROUP BY c.id HAVING SUM({NET_SQL}) IS NOT NULL),
top AS (SELECT SUM(net) AS top FROM (SELECT net FROM s ORDER BY net DESC, id LIMIT 2)),
tot AS (SELECT SUM({NET_SQL}) AS total FROM {LINES_SQL})
SELECT CAST(2 AS INTEGER) AS k, CAST(round_even(top, 0) AS BIGINT) AS top_revenue,
       CAST(round_even(total, 0) AS BIGINT) AS total_revenue,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE round_even(100 * top / total, 1) END AS share_pct
FROM top, tot
"""


@job
def payment_type_summary(t: TableSet) -> DataFrame:
    """Orders, paid orders and mean days to payment per payment type as stored."""
    o = orders(t, "payment_type", "order_date", "paid_date")
    days = F.when(F.col("paid_date").isNotNull(), F.datediff(F.to_date("paid_date"), F.to_date("order_date")))
    sums = o.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("paid_date").alias("paid_count"),
        F.sum(days).alias("days"),
    )
    return sums.select(
        "payment_type",
        "order_count",
        "paid_count",
        mean_half_up(F.col("days"), F.col("paid_count"), 1).alias("avg_days_to_pay"),
    )


PAYMENT_TYPE_SUMMARY_SQL = f"""
WITH o AS (SELECT payment_type, paid_date, date_diff('day', CAST(order_date AS DATE), CAST(paid_date AS DATE)) AS d
           FROM {ORDERS_SQL})
SELECT payment_type, COUNT(*) AS order_count, COUNT(paid_date) AS paid_count,
       CASE WHEN COUNT(paid_date) = 0 THEN NULL
            ELSE sign(SUM(d)) * ((2 * abs(SUM(d)) * 10 + COUNT(paid_date)) // (2 * COUNT(paid_date))) / 10.0
       END AS avg_days_to_pay
FROM o GROUP BY payment_type
"""
