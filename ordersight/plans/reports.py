"""The stored sales reports, their filter lists, and the dated report dataset.

``sales_reports`` rows name a dimension in ``group_by``. Each known dimension
maps to a member expression; the job runs every report the table lists by a
semi join against it, so adding or removing a report row needs no code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersight.functions.measures import display_name, whole_units
from ordersight.plans.common import LINES_SQL, NET_SQL, ORDERS_SQL, orders_with_sums, product_sums, with_shared_facts
from ordersight.plans.products import top_products_by_quantity
from ordersight.plans.sales import _monthly_sums, sales_kpis, top_customers
from ordersight.sources.tables import TableSet, job

# The dimensions a stored report can group by.
DIMENSIONS = ("category", "country_region", "customer_id", "employee_id", "product_id")


def _customer_nets(t: TableSet) -> DataFrame:
    return (
        orders_with_sums(t, "customer_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net").alias("net"))
    )


def _dimension_nets(t: TableSet) -> dict[str, DataFrame]:
    """Unrounded net per member for each dimension; columns dimension, member, net."""
    per_product = product_sums(t)
    products = t["products"].select(F.col("id").alias("product_id"), "category", "product_name")
    by_product = per_product.join(products, "product_id", "inner")
    customers = t["customers"].select(F.col("id").alias("customer_id"), "country_region", "company")
    by_customer = _customer_nets(t).join(customers, "customer_id", "inner")
    staff = t["employees"].select(F.col("id").alias("employee_id"), display_name().alias("employee_name"))
    by_employee = (
        orders_with_sums(t, "employee_id")
        .where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.sum("net").alias("net"))
        .join(staff, "employee_id", "inner")
    )

    def nets(df: DataFrame, dimension: str, member: str) -> DataFrame:
        return df.groupBy(F.col(member).alias("member")).agg(F.sum("net").alias("net")).select(
            F.lit(dimension).alias("dimension"), "member", "net"
        )

    return {
        "category": nets(by_product, "category", "category"),
        "country_region": nets(by_customer, "country_region", "country_region"),
        "customer_id": nets(by_customer, "customer_id", "company"),
        "employee_id": nets(by_employee, "employee_id", "employee_name"),
        "product_id": nets(by_product, "product_id", "product_name"),
    }


def _listed(df: DataFrame, t: TableSet) -> DataFrame:
    """Rows whose dimension names a report in sales_reports."""
    reports = t["sales_reports"].select(F.col("group_by").alias("dimension"))
    return df.join(reports, "dimension", "left_semi")


# Collation that equates case, accents and trailing spaces, as the source database compared text.
LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"


@job
def sales_by_dimension(
    t: TableSet,
    dimension: str | None = None,
    values: Sequence[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Revenue per member for every stored report, or for one `dimension`, optionally
    restricted to member `values`.

    Members compare as stored (bytes) unless a `collation` such as
    ``LOOSE_COLLATION`` is given; then members equal under it form one group,
    shown by their smallest stored spelling.
    """
    frames = _dimension_nets(t)
    chosen = [frames[dimension]] if dimension else [frames[d] for d in DIMENSIONS]
    union = chosen[0]
    for frame in chosen[1:]:
        union = union.unionByName(frame)
    if collation is not None:
        union = (
            union.groupBy("dimension", F.collate("member", collation).alias("key"))
            .agg(F.min("member").alias("member"), F.sum("net").alias("net"))
            .drop("key")
        )
    if values is not None:
        member = F.col("member") if collation is None else F.collate("member", collation)
        union = union.where(member.isin(list(values)))
    return _listed(union, t).select("dimension", "member", whole_units(F.col("net")).alias("revenue"))


SALES_BY_DIMENSION_SQL = f"""
WITH l AS (SELECT *, {NET_SQL} AS net FROM {LINES_SQL}),
lo AS (SELECT l.net, o.customer_id, o.employee_id FROM l JOIN {ORDERS_SQL} o ON l.order_id = o.id),
u AS (
  SELECT 'category' AS dimension, p.category AS member, SUM(l.net) AS net
    FROM l JOIN products p ON l.product_id = p.id GROUP BY 2
  UNION ALL SELECT 'product_id', p.product_name, SUM(l.net) FROM l JOIN products p ON l.product_id = p.id GROUP BY 2
  UNION ALL SELECT 'country_region', c.country_region, SUM(lo.net)
    FROM lo JOIN customers c ON lo.customer_id = c.id GROUP BY 2
  UNION ALL SELECT 'customer_id', c.company, SUM(lo.net) FROM lo JOIN customers c ON lo.customer_id = c.id GROUP BY 2
  UNION ALL SELECT 'employee_id', e.first_name || ' ' || e.last_name, SUM(lo.net)
    FROM lo JOIN employees e ON lo.employee_id = e.id GROUP BY 2)
SELECT dimension, member, CAST(round_even(net, 0) AS BIGINT) AS revenue
FROM u WHERE dimension IN (SELECT group_by FROM sales_reports)
"""

# Members offered by the category report filter in the standard run.
CATEGORY_FILTER = ("Hot Drinks", "Cheese", "Snacks", "Seafood")


@job
def sales_by_category_filtered(t: TableSet, values: Sequence[str] = CATEGORY_FILTER) -> DataFrame:
    """The category report restricted to chosen members, as a report filter asks."""
    chosen = t["products"].where(F.col("category").isin(list(values))).select(
        F.col("id").alias("product_id"), "category"
    )
    nets = product_sums(t).join(chosen, "product_id", "inner")
    return nets.groupBy(F.col("category").alias("member")).agg(whole_units(F.sum("net")).alias("revenue")).select(
        F.lit("category").alias("dimension"), "member", "revenue"
    )


SALES_BY_CATEGORY_FILTERED_SQL = f"""
SELECT 'category' AS dimension, p.category AS member, CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN products p ON l.product_id = p.id
WHERE p.category IN ('Hot Drinks', 'Cheese', 'Snacks', 'Seafood')
GROUP BY 2
"""


@job
def report_filter_values(t: TableSet, dimension: str | None = None) -> DataFrame:
    """Sorted distinct members each stored report (or the one for `dimension`) offers as filters."""
    sources = [
        ("category", t["products"].select(F.col("category").alias("member"))),
        ("country_region", t["customers"].select(F.col("country_region").alias("member"))),
        ("customer_id", t["customers"].select(F.col("company").alias("member"))),
        ("employee_id", t["employees"].select(display_name().alias("member"))),
        ("product_id", t["products"].select(F.col("product_name").alias("member"))),
    ]
    union = None
    for name, members in sources:
        if dimension is not None and name != dimension:
            continue
        frame = members.distinct().select(F.lit(name).alias("dimension"), "member")
        union = frame if union is None else union.unionByName(frame)
    return _listed(union, t).orderBy("dimension", F.asc_nulls_first("member"))


REPORT_FILTER_VALUES_SQL = """
WITH u AS (
  SELECT DISTINCT 'category' AS dimension, category AS member FROM products
  UNION SELECT DISTINCT 'country_region', country_region FROM customers
  UNION SELECT DISTINCT 'customer_id', company FROM customers
  UNION SELECT DISTINCT 'employee_id', first_name || ' ' || last_name FROM employees
  UNION SELECT DISTINCT 'product_id', product_name FROM products)
SELECT dimension, member FROM u WHERE dimension IN (SELECT group_by FROM sales_reports)
"""

VALUE_TYPE = "decimal(38,4)"


def _section(df: DataFrame, section: str, label: str, value: str, order: list) -> DataFrame:
    """Rows of one ranked section; `df` is already cut to a handful of rows."""
    w = Window.orderBy(*order)
    return df.select(
        F.lit(section).alias("section"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast(VALUE_TYPE).alias("value"),
    )


@job
def report_dataset(t: TableSet, report_date: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """The sales report's content for one run date as one long table.

    Sections: 'kpi' (revenue, quantity), 'top_products' (ten names by units),
    'top_customers' (five by revenue) and 'monthly' (revenue per month). The
    ranked sections are cut to their few rows before being numbered. The
    sections share one de-duplication of lines and orders.
    """
    t = with_shared_facts(
        t, ["order_id", "product_id", "quantity", "unit_price", "discount"], ["customer_id", "order_date"]
    )
    kpis = sales_kpis(t)
    kpi = kpis.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("position"), F.lit("revenue").alias("label"),
                         F.col("revenue").cast(VALUE_TYPE).alias("value")),
                F.struct(F.lit(2).alias("position"), F.lit("quantity").alias("label"),
                         F.col("quantity").cast(VALUE_TYPE).alias("value")),
            )
        )
    ).select(F.lit("kpi").alias("section"), F.col("position").cast("int"), "label", "value")
    products = _section(
        top_products_by_quantity(t), "top_products", "product_name", "quantity",
        [F.desc_nulls_last("quantity"), F.asc_nulls_last("product_name")],
    )
    customers = _section(
        top_customers(t), "top_customers", "customer_name", "revenue",
        [F.desc_nulls_last("revenue"), F.asc("customer_id")],
    )
    monthly = _section(
        _monthly_sums(t).select("month", whole_units(F.col("net")).alias("revenue")),
        "monthly", "month", "revenue", [F.asc("month")],
    )
    rows = kpi.unionByName(products).unionByName(customers).unionByName(monthly)
    return rows.select(
        F.lit(report_date).alias("report_date"),
        "section",
        "position",
        "label",
        "value",
        F.format_number(F.bround(F.col("value"), 0), 0).alias("display"),
    )


def _report_sql() -> str:
    from ordersight.plans.products import TOP_PRODUCTS_BY_QUANTITY_SQL
    from ordersight.plans.sales import MONTHLY_REVENUE_SQL, SALES_KPIS_SQL, TOP_CUSTOMERS_SQL

    return f"""
WITH k AS ({SALES_KPIS_SQL}),
tp AS ({TOP_PRODUCTS_BY_QUANTITY_SQL}),
tc AS ({TOP_CUSTOMERS_SQL}),
m AS ({MONTHLY_REVENUE_SQL}),
u AS (
  SELECT 'kpi' AS section, 1 AS position, 'revenue' AS label, CAST(revenue AS DECIMAL(38,4)) AS value FROM k
  UNION ALL SELECT 'kpi', 2, 'quantity', CAST(quantity AS DECIMAL(38,4)) FROM k
  UNION ALL SELECT 'top_products', row_number() OVER (ORDER BY quantity DESC NULLS LAST, product_name ASC NULLS LAST),
                   product_name, CAST(quantity AS DECIMAL(38,4)) FROM tp
  UNION ALL SELECT 'top_customers', row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id),
                   customer_name, CAST(revenue AS DECIMAL(38,4)) FROM tc
  UNION ALL SELECT 'monthly', row_number() OVER (ORDER BY month), month, CAST(revenue AS DECIMAL(38,4)) FROM m)
SELECT DATE '2025-01-31' AS report_date, section, CAST(position AS INTEGER) AS position, label, value,
       CASE WHEN value IS NULL THEN NULL ELSE format('{{:,}}', CAST(round_even(value, 0) AS BIGINT)) END AS display
FROM u
"""


REPORT_DATASET_SQL = _report_sql()


def report_title(report_date: dt.date) -> str:
    """The report's heading for a run date, with the date written day-month-year."""
    return f"Sales report {report_date:%d-%m-%Y}"
