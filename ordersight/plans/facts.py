"""The flat sales table that dashboards read: every order line with its order, customer, employee, carrier and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import display_name
from ordersight.operators.dedup import once_per_key
from ordersight.plans.common import LINES_SQL, NET_SQL, ORDERS_SQL, orders, priced_lines
from ordersight.session import fresh_folder
from ordersight.sources import versions
from ordersight.sources.tables import TableSet, job

# Rows without a key are spread over this many join keys.
SPREAD = 1024


def look_up(rows: DataFrame, key: str, parents: DataFrame, spread_by: str) -> DataFrame:
    """Every row with the columns of its parent, NULL where `key` is NULL or unknown.

    `parents` has one row per `key`. A plain left join sends all rows without a
    key to one task. Here such rows carry a salt taken from `spread_by`, which no parent has.
    Rows of one frequent key are split by adaptive execution.
    """
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)))
    salted = lambda salt: F.struct(F.col(key).alias("key"), salt.cast("bigint").alias("salt"))
    few = parents.select(salted(F.lit(None)).alias("_salted"), *(c for c in parents.columns if c != key))
    return rows.withColumn("_salted", salted(salt)).join(few, "_salted", "left").drop("_salted")


def _parents(t: TableSet, table: str, key: str, **columns: Column) -> DataFrame:
    return once_per_key(t[table], "id").select(F.col("id").alias(key), *(c.alias(name) for name, c in columns.items()))


def sales_facts(t: TableSet) -> DataFrame:
    """One row per order line. Orders get their customer, employee and carrier first, while they are fewer than lines."""
    facts = orders(t, "order_date", "customer_id", "employee_id", "shipper_id")
    customers = _parents(t, "customers", "customer_id", customer_name=display_name(), country_region=F.col("country_region"))
    facts = look_up(facts, "customer_id", customers, "order_id")
    facts = look_up(facts, "employee_id", _parents(t, "employees", "employee_id", employee_name=display_name()), "order_id")
    facts = look_up(facts, "shipper_id", _parents(t, "shippers", "shipper_id", shipper_company=F.col("company")), "order_id")
    lines = priced_lines(t, "order_id", "product_id").withColumnRenamed("id", "line_id")
    products = _parents(t, "products", "product_id", product_name=F.col("product_name"), category=F.col("category"))
    lines = look_up(look_up(lines, "order_id", facts, "line_id"), "product_id", products, "line_id")
    return lines.select(
        "line_id", "order_id", "order_date", "customer_id", "customer_name", "country_region", "employee_id", "employee_name",
        "shipper_company", "product_id", "product_name", "category", "quantity", "net",
    )


@job
def sales_fact_table(t: TableSet, out: str | None = None) -> DataFrame:
    """The flat sales table, written as the newest version of `out`."""
    facts, out = sales_facts(t), out or fresh_folder(t.spark, "sales-facts")
    versions.write_version(facts, out)
    return versions.read_latest(t.spark, out, facts.schema)


SALES_FACT_TABLE_SQL = f"""
SELECT d.id AS line_id, d.order_id, o.order_date, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       c.country_region, o.employee_id, e.first_name || ' ' || e.last_name AS employee_name, s.company AS shipper_company,
       d.product_id, p.product_name, p.category, d.quantity, CAST({NET_SQL} AS DECIMAL(38,12)) AS net
FROM {LINES_SQL} d LEFT JOIN {ORDERS_SQL} o ON o.id = d.order_id LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN employees e ON e.id = o.employee_id LEFT JOIN shippers s ON s.id = o.shipper_id
LEFT JOIN (SELECT DISTINCT * FROM products) p ON p.id = d.product_id
"""
