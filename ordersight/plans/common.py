"""Base frames shared by the jobs: de-duplicated facts and per-order sums.

Order lines are the largest table. Most revenue jobs need them only summed
per order, so lines are reduced to one row per order before any join: the
join and everything after it then work on orders, not lines, and a product or
customer that holds a large share of the lines never concentrates raw rows in
one task, since partial aggregation combines them inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import net_amount
from ordersight.operators.dedup import current_versions, once_per_key
from ordersight.sources.tables import TableSet

# Reference SQL fragments (DuckDB) shared by the queries' reference SQL.
LINES_SQL = "(SELECT DISTINCT * FROM order_details)"
ORDERS_SQL = "(SELECT DISTINCT * FROM sales_orders)"
NET_SQL = "CAST(quantity * unit_price AS DECIMAL(27,8)) * (1 - CAST(discount AS DECIMAL(9,4)))"
LEDGER_SQL = (
    "(SELECT * FROM (SELECT DISTINCT * FROM inventory_transactions) "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY transaction_modified_date DESC) = 1)"
)


def lines(t: TableSet, *columns: str) -> DataFrame:
    """Order lines, one row per line id, projected to `columns` (plus id)."""
    shared = t.distinct("order_details")
    if shared is not None:
        return shared.select(*dict.fromkeys(["id", *columns]))
    return once_per_key(t["order_details"], "id", list(columns))


def orders(t: TableSet, *columns: str) -> DataFrame:
    """Sales orders, one row per order id, with id renamed to order_id."""
    shared = t.distinct("sales_orders")
    base = (
        shared.select(*dict.fromkeys(["id", *columns]))
        if shared is not None
        else once_per_key(t["sales_orders"], "id", list(columns))
    )
    return base.withColumnRenamed("id", "order_id")


def with_shared_facts(t: TableSet, line_columns: list[str], order_columns: list[str]) -> TableSet:
    """A bundle whose jobs share one de-duplication of lines and orders.

    Each row is kept as one struct until its copies are gone. Whatever columns
    a job then uses, it needs the same shuffle, so a query made of several
    jobs reads and shuffles each table once.
    """

    def shared(name: str, columns: list[str]) -> DataFrame:
        rows = t[name].groupBy("id").agg(F.first(F.struct(*columns)).alias("row"))
        return rows.select("id", "row.*")

    return t.with_distinct(
        order_details=shared("order_details", line_columns), sales_orders=shared("sales_orders", order_columns)
    )


def priced_lines(t: TableSet, *columns: str) -> DataFrame:
    """Distinct lines with their exact discounted amount `net` (NULL without a price)."""
    base = lines(t, "quantity", "unit_price", "discount", *columns)
    return base.withColumn("net", net_amount())


def order_sums(t: TableSet) -> DataFrame:
    """Per order id found on lines: net (sum of nets), quantity and line count."""
    return (
        priced_lines(t, "order_id")
        .groupBy("order_id")
        .agg(
            F.sum("net").alias("net"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def orders_with_sums(t: TableSet, *order_columns: str) -> DataFrame:
    """Per-order sums joined to their (existing) order's columns."""
    return order_sums(t).join(orders(t, *order_columns), "order_id", "inner")


def product_sums(t: TableSet) -> DataFrame:
    """Per product id on lines (NULL a group): net and quantity sums."""
    return (
        priced_lines(t, "product_id")
        .groupBy("product_id")
        .agg(F.sum("net").alias("net"), F.sum("quantity").alias("quantity"))
    )


def ledger(t: TableSet, *columns: str) -> DataFrame:
    """Current stock movements: the latest version of each movement id."""
    cols = ["id", "transaction_modified_date", *columns]
    return current_versions(t["inventory_transactions"], "id", "transaction_modified_date", list(dict.fromkeys(cols)))
