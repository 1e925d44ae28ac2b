"""Integrity checks the source database enforced row by row, as whole-table jobs.

Parquet enforces nothing, so keys, foreign keys, required columns and text
lengths are checked after loading. Every check is an aggregation keyed on
the checked column, so it scales with the tables and never gathers a table on
one machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_NAMES, TableSet, job, schema_of

# Rows that a task counts by key where a parent table has more keys than this.
TASK_ROWS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


@job
def duplicate_keys(t: TableSet, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Non-NULL primary key values held by two or more rows, per table."""
    frames = []
    for name in tables:
        key = PRIMARY_KEYS[name]
        frames.append(
            t[name]
            .where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        )
    return _union(frames)


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({PRIMARY_KEYS[name]} AS VARCHAR) AS key_value, COUNT(*) AS row_count "
    f"FROM {name} WHERE {PRIMARY_KEYS[name]} IS NOT NULL GROUP BY {PRIMARY_KEYS[name]} HAVING COUNT(*) > 1"
    for name in TABLE_NAMES
)


def _references(t: TableSet) -> DataFrame:
    """Every key value that child rows hold, with the number of those rows and whether its parent has it (`known`).

    All that refers to one parent is counted together with the parent's own keys, without a join.
    """
    frames = []
    for parent in dict.fromkeys(parent for _, _, parent in FOREIGN_KEYS):
        children = [(child, column) for child, column, of in FOREIGN_KEYS if of == parent]
        sources = [(parent, "id"), *children]
        rows = _union([
            t[name].where(F.col(column).isNotNull()).select(
                F.col(column).alias("key_value"), *(F.lit(int(i == j)).cast("bigint").alias(f"n{j}") for j in range(len(sources)))
            )
            for i, (name, column) in enumerate(sources)
        ])
        sums = [F.sum(f"n{j}").alias(f"n{j}") for j in range(len(sources))]
        if t[parent].count() > TASK_ROWS:
            # Nearly every row has a key of its own, so a task's memory follows its rows: more rows make more tasks.
            tasks = sum(t[name].count() for name, _ in sources) // TASK_ROWS + 1
            # A key that very many rows hold is first counted in several tasks.
            rows = rows.withColumn("part", F.spark_partition_id() % 16).repartition(tasks, "key_value", "part")
            rows = rows.groupBy("key_value", "part").agg(*sums).repartition(tasks, "key_value")
        counted = F.array(*(
            F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("fk_column"), F.col(f"n{j}").alias("row_count"))
            for j, (child, column) in enumerate(children, 1)
        ))
        frames.append(
            rows.groupBy("key_value").agg(*sums)
            .select(F.lit(parent).alias("parent_table"), "key_value", (F.col("n0") > 0).alias("known"), F.inline(counted))
            .where("row_count > 0")
        )
    return _union(frames)


@job
def orphan_rows(t: TableSet) -> DataFrame:
    """Child key values that match no parent id, with the child rows holding them."""
    return _references(t).where("NOT known").select("child_table", "fk_column", F.col("key_value").alias("fk_value"), "row_count")


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{column}' AS fk_column, {column} AS fk_value, COUNT(*) AS row_count "
    f"FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) "
    f"GROUP BY {column}"
    for child, column, parent in FOREIGN_KEYS
)


@job
def blocked_key_changes(t: TableSet) -> DataFrame:
    """Existing parent keys that child rows refer to, so they cannot be deleted or re-keyed."""
    return _references(t).where("known").select("parent_table", "key_value", "child_table", "fk_column", "row_count")


BLOCKED_KEY_CHANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{parent}' AS parent_table, {column} AS key_value, '{child}' AS child_table, '{column}' AS fk_column, "
    f"COUNT(*) AS row_count FROM {child} WHERE {column} IN (SELECT id FROM {parent}) GROUP BY {column}"
    for child, column, parent in FOREIGN_KEYS
)

# Columns that may not be NULL, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("id",),
    "employees": ("id",),
    "shippers": ("id",),
    "products": ("id", "list_price", "discontinued"),
    "sales_orders": ("id", "order_date"),
    "order_details": ("id", "order_id", "quantity", "discount"),
    "purchase_orders": ("id", "creation_date", "shipping_fee", "taxes"),
    "purchase_order_details": ("id", "purchase_order_id", "quantity", "unit_cost", "posted_to_inventory"),
    "inventory_transactions": (
        "id", "transaction_type", "transaction_created_date", "transaction_modified_date", "product_id", "quantity",
    ),
    "invoices": ("id", "invoice_date"),
    "sales_reports": ("group_by", "is_default"),
    "dump_lines": ("line_no", "text"),
}

# Declared text lengths: columns without a limit, and the exceptions to 50 characters.
UNLIMITED_TEXT = ("address", "ship_address", "notes", "description", "supplier_ids", "filter_row_source", "text")
SHORT_TEXT = {"zip_postal_code": 15, "product_code": 25, "comments": 255}


def declared_length(table: str, column: str) -> int | None:
    """The declared character limit of a text column, or None if unlimited."""
    if column in UNLIMITED_TEXT:
        return None
    if column == "zip_postal_code":
        return SHORT_TEXT[column] if table == "customers" else 50
    if "phone" in column:
        return 25
    return SHORT_TEXT.get(column, 50)


def rule_specs(table: str) -> list[tuple[str, str, int | None]]:
    """(column, rule, length limit) for every rule checked on a table."""
    rules: list[tuple[str, str, int | None]] = [(c, "null", None) for c in REQUIRED_COLUMNS.get(table, ())]
    for field in schema_of(table).fields:
        if field.dataType.simpleString() == "string":
            limit = declared_length(table, field.name)
            if limit is not None:
                rules.append((field.name, "too_long", limit))
    return rules


def _test(column: str, rule: str, limit: int | None) -> F.Column:
    return F.col(column).isNull() if rule == "null" else F.length(column) > limit


@job
def column_violations(t: TableSet, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Rows breaking a required-column or declared-length rule, per table, column and rule.

    Each table is scanned once: one aggregation counts every rule, and the
    counts are then unpivoted into rows.
    """
    frames = []
    for name in tables:
        rules = rule_specs(name)
        counts = t[name].agg(
            *[F.count_if(_test(column, rule, limit)).alias(f"{column}|{rule}") for column, rule, limit in rules]
        )
        long = counts.unpivot([], [f"{c}|{r}" for c, r, _ in rules], "rule_key", "row_count")
        frames.append(
            long.where(F.col("row_count") > 0).select(
                F.lit(name).alias("table_name"),
                F.split_part("rule_key", F.lit("|"), F.lit(1)).alias("column_name"),
                F.split_part("rule_key", F.lit("|"), F.lit(2)).alias("rule"),
                F.col("row_count").cast("bigint"),
            )
        )
    return _union(frames)


def _column_violations_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for column, rule, limit in rule_specs(name):
            test = f"{column} IS NULL" if rule == "null" else f"length({column}) > {limit}"
            parts.append(
                f"SELECT '{name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, COUNT(*) AS row_count "
                f"FROM {name} WHERE {test} HAVING COUNT(*) > 0"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_VIOLATIONS_SQL = _column_violations_sql()


def _broken(df: DataFrame, table: str, **rules: F.Column) -> DataFrame:
    """One row for each record of `df` and rule that it breaks."""
    names = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), "record_id", F.explode(names).alias("rule"))


def _facts(*sources: tuple[DataFrame, str, dict[str, F.Column]]) -> DataFrame:
    """All that several tables say about a record, in one row per record.

    Each source gives a table, the column that names the record, and facts about
    it. Tasks sum up what they hold of a record before anything is moved, so all
    rules share one shuffle whatever their number.
    """
    names = dict.fromkeys(name for _, _, facts in sources for name in facts)
    rows = [
        df.select(F.col(key).alias("record_id"), *(facts.get(n, F.lit(None)).alias(n) for n in names)).where("record_id IS NOT NULL")
        for df, key, facts in sources
    ]
    return _union(rows).groupBy("record_id").agg(*(F.max(n).alias(n) for n in names))


@job
def workflow_violations(t: TableSet) -> DataFrame:
    """Sales and purchase records whose state skips a step that the order process demands."""
    yes = F.lit(True)
    state = {"known": yes, "status_id": F.col("status_id").cast("int")}
    sales = _facts(
        (t["sales_orders"], "id", {**state, "shipped": F.col("shipped_date").isNotNull()}),
        (t["invoices"], "order_id", {"invoiced": yes}),
        (t["order_details"], "order_id", {"lined": yes}),
    )
    purchases = _facts((t["purchase_orders"], "id", state), (t["purchase_order_details"], "purchase_order_id", {"lined": yes}))
    received = t["purchase_order_details"].withColumnRenamed("id", "record_id")
    missing = lambda fact: F.col(fact).isNull()
    return _union([
        _broken(
            sales.where("known"), "sales_orders",
            shipped_not_invoiced=F.col("status_id").isin(2, 3) & missing("invoiced"),
            closed_not_shipped=(F.col("status_id") == 3) & ~F.col("shipped"),
            invoiced_without_lines=F.col("invoiced") & missing("lined"),
        ),
        _broken(purchases.where("known"), "purchase_orders", approved_without_lines=F.col("status_id").isin(2, 3) & missing("lined")),
        _broken(received, "purchase_order_details", posted_not_received=F.col("posted_to_inventory") & missing("date_received")),
    ])


WORKFLOW_VIOLATIONS_SQL = """
WITH o AS (SELECT DISTINCT id, status_id, shipped_date, id IN (SELECT order_id FROM invoices WHERE order_id IS NOT NULL) AS invoiced,
                  id IN (SELECT order_id FROM order_details) AS lined
           FROM sales_orders)
SELECT 'sales_orders' AS table_name, id AS record_id, 'shipped_not_invoiced' AS rule FROM o WHERE status_id IN (2, 3) AND NOT invoiced
UNION ALL SELECT 'sales_orders', id, 'closed_not_shipped' FROM o WHERE status_id = 3 AND shipped_date IS NULL
UNION ALL SELECT 'sales_orders', id, 'invoiced_without_lines' FROM o WHERE invoiced AND NOT lined
UNION ALL SELECT 'purchase_orders', id, 'approved_without_lines' FROM purchase_orders
WHERE status_id IN (2, 3) AND id NOT IN (SELECT purchase_order_id FROM purchase_order_details)
UNION ALL SELECT 'purchase_order_details', id, 'posted_not_received' FROM purchase_order_details
WHERE posted_to_inventory AND date_received IS NULL
"""
