"""Load-time rules: declared defaults for omitted columns, and ids for keyless rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.operators.ids import assign_ids as number_keyless
from ordersight.sources.tables import TableSet, job, schema_of

# The value an omitted column takes; NOW means the load time. Columns not listed default to NULL.
NOW = object()
DECLARED_DEFAULTS: dict[str, dict[str, object]] = {
    "sales_orders": {"order_date": NOW, "shipping_fee": Decimal("0"), "taxes": Decimal("0"), "tax_rate": 0.0,
                     "status_id": 0},
    "order_details": {"quantity": Decimal("0"), "unit_price": Decimal("0"), "discount": 0.0},
    "products": {"standard_cost": Decimal("0"), "list_price": Decimal("0"), "discontinued": False},
    "purchase_orders": {"creation_date": NOW, "status_id": 0, "shipping_fee": Decimal("0"), "taxes": Decimal("0"),
                        "payment_amount": Decimal("0")},
    "purchase_order_details": {"posted_to_inventory": False},
    "inventory_transactions": {"transaction_created_date": NOW, "transaction_modified_date": NOW},
    "invoices": {"invoice_date": NOW, "tax": Decimal("0"), "shipping": Decimal("0"), "amount_due": Decimal("0")},
    "sales_reports": {"is_default": False},
}


def apply_defaults(df: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Rows of `df` with every column of `table`, in declared order.

    Columns `df` lacks take their declared default (NULL if none, the load
    time for time stamps); columns it has keep their values, explicit NULLs
    included. Present columns are cast to their declared types.
    """
    load_time = now or dt.datetime.now().replace(microsecond=0)
    defaults = DECLARED_DEFAULTS.get(table, {})
    present = set(df.columns)
    columns = []
    for field in schema_of(table).fields:
        if field.name in present:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            value = load_time if value is NOW else value
            columns.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*columns)


# Ordering of invoices entered without a key when they are given ids.
INVOICE_ID_ORDER = ("invoice_date", "order_id", "due_date", "tax", "shipping", "amount_due")


@job
def assign_ids(t: TableSet) -> DataFrame:
    """Invoices entered without a key get new increasing ids after the largest existing id."""
    return number_keyless(t["invoices"], "id", INVOICE_ID_ORDER)


ASSIGN_IDS_SQL = """
WITH m AS (SELECT COALESCE(MAX(id), 0) AS top FROM invoices)
SELECT id, order_id, invoice_date, due_date, tax, shipping, amount_due FROM invoices WHERE id IS NOT NULL
UNION ALL
SELECT CAST(m.top + row_number() OVER (ORDER BY invoice_date NULLS FIRST, order_id NULLS FIRST, due_date NULLS FIRST,
                                              tax NULLS FIRST, shipping NULLS FIRST, amount_due NULLS FIRST) AS BIGINT),
       order_id, invoice_date, due_date, tax, shipping, amount_due
FROM invoices, m WHERE id IS NULL
"""


def _flag_missing(df: DataFrame, column: str, parents: DataFrame, rule: str) -> DataFrame:
    """Add a boolean column `rule` true where a non-NULL `column` matches no parent key."""
    keys = parents.select(F.col("id").alias(column)).distinct().withColumn(f"_{rule}", F.lit(True))
    joined = df.join(keys, column, "left")
    return joined.withColumn(rule, F.col(column).isNotNull() & F.col(f"_{rule}").isNull()).drop(f"_{rule}")


def _outcome(df: DataFrame, rules: list[str], columns: list[str]) -> DataFrame:
    """Rows with `rules`, the names of the rules each breaks, and their outcome."""
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    tagged = df.select(*columns, broken.alias("rules"))
    return tagged.withColumn(
        "outcome", F.when(F.size("rules") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )


@job
def raw_load_validate(t: TableSet, out: str | None = None) -> DataFrame:
    """Load raw order and line extracts: drop copies, quarantine rule breakers, write clean tables.

    Each table is checked in one pass and written once under ``<out>/<table>``,
    partitioned by outcome: ``outcome=clean`` holds the clean table and
    ``outcome=quarantine`` the rows that broke a rule, with the rules they
    broke. ``<out>/summary`` holds the counts, returned as read back.
    """
    from ordersight.operators.dedup import once_per_key
    from ordersight.session import fresh_folder

    spark = t.spark
    out = out or fresh_folder(spark, "load")

    orders = once_per_key(t["sales_orders"], "id")
    for column, parent, rule in (
        ("customer_id", "customers", "unknown_customer"),
        ("employee_id", "employees", "unknown_employee"),
        ("shipper_id", "shippers", "unknown_shipper"),
    ):
        orders = _flag_missing(orders, column, t[parent], rule)

    lines = once_per_key(t["order_details"], "id")
    lines = _flag_missing(lines, "order_id", t["sales_orders"], "unknown_order")
    lines = _flag_missing(lines, "product_id", t["products"], "unknown_product")
    lines = lines.withColumns(
        {
            "negative_quantity": F.coalesce(F.col("quantity") < 0, F.lit(False)),
            "discount_out_of_range": F.coalesce((F.col("discount") < 0) | (F.col("discount") > 1), F.lit(False)),
        }
    )
    checked = {
        "sales_orders": _outcome(
            orders, ["unknown_customer", "unknown_employee", "unknown_shipper"], t["sales_orders"].columns
        ),
        "order_details": _outcome(
            lines,
            ["unknown_order", "unknown_product", "negative_quantity", "discount_out_of_range"],
            t["order_details"].columns,
        ),
    }

    summaries = []
    for name, frame in checked.items():
        frame.write.partitionBy("outcome").parquet(os.path.join(out, name))
        written = spark.read.parquet(os.path.join(out, name)).agg(
            F.struct(
                F.count_if(F.col("outcome") == "clean").alias("clean"),
                F.count_if(F.col("outcome") == "quarantine").alias("held"),
            )
        ).scalar()
        read = t[name].agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_distinct(F.struct("id")).alias("ids")
        ).withColumn("w", written)
        summaries.append(
            read.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("ids")).alias("copies_removed"),
                F.col("w.held").alias("rows_quarantined"),
                F.col("w.clean").alias("rows_written"),
            )
        )
    summaries[0].unionByName(summaries[1]).coalesce(1).write.parquet(os.path.join(out, "summary"))
    return spark.read.parquet(os.path.join(out, "summary"))


def clean_table(spark, out: str, name: str) -> DataFrame:
    """The clean rows a validated load wrote for one table."""
    return spark.read.parquet(os.path.join(out, name)).where(F.col("outcome") == "clean").drop("outcome", "rules")


RAW_LOAD_VALIDATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM sales_orders),
l AS (SELECT DISTINCT * FROM order_details),
bad_o AS (SELECT COUNT(*) AS n FROM o
          WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers))
             OR (employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees))
             OR (shipper_id IS NOT NULL AND shipper_id NOT IN (SELECT id FROM shippers))),
bad_l AS (SELECT COUNT(*) AS n FROM l
          WHERE order_id NOT IN (SELECT id FROM sales_orders)
             OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products))
             OR quantity < 0 OR discount < 0 OR discount > 1)
SELECT 'sales_orders' AS table_name, (SELECT COUNT(*) FROM sales_orders) AS rows_read,
       (SELECT COUNT(*) FROM sales_orders) - (SELECT COUNT(*) FROM o) AS copies_removed,
       (SELECT n FROM bad_o) AS rows_quarantined, (SELECT COUNT(*) FROM o) - (SELECT n FROM bad_o) AS rows_written
UNION ALL
SELECT 'order_details', (SELECT COUNT(*) FROM order_details),
       (SELECT COUNT(*) FROM order_details) - (SELECT COUNT(*) FROM l),
       (SELECT n FROM bad_l), (SELECT COUNT(*) FROM l) - (SELECT n FROM bad_l)
"""
