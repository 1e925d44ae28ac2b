"""Recovering typed rows from the text of a logical database backup.

The backup is data, never executed. Each insert statement is one line of the
form ``INSERT INTO `table` VALUES (...),(...);``. Tuples and fields are cut
out with quote-aware regular expressions whose possessive quantifiers keep
long values from exhausting the regex stack; a quoted ``'NULL'`` stays text
and only a bare NULL is NULL. A line that does not end with ``);`` was cut off
and yields no rows. Each line is parsed in the task that reads it, so the
work spreads across as many tasks as the backup has line splits.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.session import fresh_folder
from ordersight.sources.tables import TableSet, job

# One parenthesised tuple; quoted values may hold commas, parentheses and escapes.
TUPLE_PATTERN = r"\((?:'(?:[^'\\]++|\\.)*+'|[^'()]++)*+\)"
# One field inside a tuple: a quoted value or a bare token (number or NULL).
FIELD_PATTERN = r"'(?:[^'\\]++|\\.)*+'|[^,']++"

# Column lists and Spark types of the tables the backup holds.
DUMP_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("id", "bigint"), ("company", "string"), ("last_name", "string"), ("first_name", "string"),
        ("city", "string"), ("notes", "string"),
    ],
    "order_details": [
        ("id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("quantity", "decimal(18,4)"),
        ("unit_price", "decimal(19,4)"), ("discount", "double"), ("date_allocated", "timestamp_ntz"),
    ],
}

# MySQL column types as Spark types; integer keys are widened to bigint.
_MYSQL_TYPES = {
    "int": "bigint", "integer": "bigint", "bigint": "bigint", "smallint": "bigint", "mediumint": "bigint",
    "tinyint": "tinyint", "varchar": "string", "char": "string", "text": "string", "longtext": "string",
    "mediumtext": "string", "double": "double", "float": "double", "datetime": "timestamp_ntz",
    "timestamp": "timestamp_ntz", "date": "date", "bit": "boolean", "longblob": "binary", "blob": "binary",
}

# Backslash escapes of the dump format, other than an escaped backslash.
_ESCAPES = (("0", "\u0000"), ("n", "\n"), ("r", "\r"), ("t", "\t"), ("b", "\b"), ("Z", "\u001a"))


def spark_type(mysql_type: str) -> str:
    """The Spark type of a column type written in a CREATE TABLE statement."""
    kind = mysql_type.lower()
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
    if decimal:
        return f"decimal({decimal[1]},{decimal[2]})"
    if kind == "tinyint(1)":
        return "boolean"
    return _MYSQL_TYPES[re.sub(r"\(.*\)", "", kind)]


def _unescape(quoted: Column) -> Column:
    """Text of a single-quoted value: quotes removed, backslash escapes resolved in one pass."""
    body = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    # Escaped backslashes are split out first, so every backslash left starts an escape.
    pieces = F.split(body, r"\\\\", -1)

    def resolve(piece: Column) -> Column:
        for code, char in _ESCAPES:
            piece = F.regexp_replace(piece, F.lit("\\\\" + code), F.lit(char))
        return F.regexp_replace(piece, F.lit(r"\\(.)"), F.lit("$1"))

    return F.array_join(F.transform(pieces, resolve), "\\")


def _decode(raw: Column) -> Column:
    return F.when(raw == "NULL", F.lit(None).cast("string")).when(raw.startswith("'"), _unescape(raw)).otherwise(raw)


def insert_prefix(table: str) -> str:
    return f"INSERT INTO `{table}` VALUES "


def insert_lines(lines: DataFrame, table: str) -> DataFrame:
    """Insert lines of `table` with a flag telling complete lines from cut-off ones."""
    prefix = insert_prefix(table)
    return lines.where(F.col("text").startswith(prefix)).withColumn("complete", F.col("text").endswith(");"))


def insert_fields(lines: DataFrame, table: str) -> DataFrame:
    """`line_no, raw` for every tuple of the complete insert lines; `raw` holds its values as written, quotes included."""
    prefix = insert_prefix(table)
    complete = insert_lines(lines, table).where("complete")
    tuples = complete.select(
        "line_no",
        F.posexplode(F.regexp_extract_all(F.expr(f"substring(text, {len(prefix) + 1})"), F.lit(TUPLE_PATTERN), 0))
        .alias("tuple_no", "tuple"),
    )
    return tuples.select(
        "line_no",
        F.regexp_extract_all(
            F.expr("substring(tuple, 2, length(tuple) - 2)"), F.lit(FIELD_PATTERN), 0
        ).alias("raw"),
    )


def parse_inserts(lines: DataFrame, table: str, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Typed rows of `table` from the complete insert lines of a backup.

    `lines` has columns line_no and text. Every tuple is one row; values that
    do not fit their type (such as 31 April) become NULL while the row stays.
    """
    columns = columns or DUMP_COLUMNS[table]
    typed = [
        _decode(F.element_at("raw", i + 1)).try_cast(kind).alias(name) for i, (name, kind) in enumerate(columns)
    ]
    return insert_fields(lines, table).select(*typed)


def create_columns(lines: DataFrame, table: str) -> list[tuple[str, str]]:
    """Column names and Spark types declared by the backup's CREATE TABLE for `table`.

    Only the few lines of that one statement reach the driver.
    """
    start = lines.where(F.col("text") == f"CREATE TABLE `{table}` (").agg(F.min("line_no")).scalar()
    stop = lines.where(F.col("text").startswith(")") & (F.col("line_no") > start)).agg(F.min("line_no")).scalar()
    body = lines.where((F.col("line_no") > start) & (F.col("line_no") < stop)).select(
        "line_no",
        F.regexp_extract("text", r"^\s*`(\w+)`\s+(\w+(?:\(\d+(?:,\d+)?\))?)", 1).alias("name"),
        F.regexp_extract("text", r"^\s*`(\w+)`\s+(\w+(?:\(\d+(?:,\d+)?\))?)", 2).alias("kind"),
    )
    rows = body.where(F.col("name") != "").orderBy("line_no").collect()
    return [(r["name"], spark_type(r["kind"])) for r in rows]


@job
def dump_customer_rows(t: TableSet) -> DataFrame:
    """Typed customer rows recovered from the backup's insert statements."""
    return parse_inserts(t["dump_lines"], "customers")


@job
def dump_order_detail_rows(t: TableSet) -> DataFrame:
    """Typed order-line rows recovered from the backup's insert statements."""
    return parse_inserts(t["dump_lines"], "order_details")


RESTORED_TABLES = ("customers", "order_details")


@job
def database_restore(t: TableSet, out: str | None = None, tables: tuple[str, ...] = RESTORED_TABLES) -> DataFrame:
    """Restore tables from the backup text into `out`, quarantining cut-off insert lines.

    Writes ``tables/<name>`` typed as the backup's CREATE statements declare,
    ``quarantine`` (line_no, table_name, text of every cut-off insert line) and
    ``manifest`` (table_name, row_count, rejected_lines), and returns the
    manifest as read back.
    """
    out = out or fresh_folder(t.spark, "restore")
    lines = t["dump_lines"].select("line_no", "text")
    quarantined = None
    for table in tables:
        columns = create_columns(lines, table) or DUMP_COLUMNS[table]
        parse_inserts(lines, table, columns).write.parquet(os.path.join(out, "tables", table))
        rejected = insert_lines(lines, table).where(~F.col("complete")).select(
            "line_no", F.lit(table).alias("table_name"), "text"
        )
        quarantined = rejected if quarantined is None else quarantined.unionByName(rejected)
    quarantined.write.parquet(os.path.join(out, "quarantine"))
    spark = t.spark
    rejected_counts = spark.read.parquet(os.path.join(out, "quarantine")).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rejected_lines")
    )
    restored = None
    for table in tables:
        counted = spark.read.parquet(os.path.join(out, "tables", table)).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(table).alias("table_name"), "row_count")
        restored = counted if restored is None else restored.unionByName(counted)
    manifest = restored.join(rejected_counts, "table_name", "left").select(
        "table_name", "row_count", F.coalesce(F.col("rejected_lines"), F.lit(0)).alias("rejected_lines")
    )
    manifest.coalesce(1).write.parquet(os.path.join(out, "manifest"))
    return spark.read.parquet(os.path.join(out, "manifest"))


NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def fits_type(text: Column, kind: str) -> Column:
    """Whether the whole text is a value of the Spark type `kind`. Decimals may have more places than the type keeps."""
    if kind == "bigint":
        return text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull()
    if kind.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", kind))
        # A wide type first: one that just fits would round a value up to one digit more.
        value = F.abs(text.try_cast(f"decimal(38,{38 - precision})"))
        return text.rlike(rf"^{NUMBER}\z") & F.coalesce(value < F.lit(10 ** (precision - scale)), F.lit(False))
    if kind == "double":
        return text.rlike(rf"^{NUMBER}\z") & (F.abs(text.try_cast("double")) < F.lit(float("inf")))
    if kind == "timestamp_ntz":
        return text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z") & text.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def misfits(lines: DataFrame, table: str) -> DataFrame:
    """`line_no, table_name, column_name, value` for every value that doesn't fit its column's type."""
    values = [
        F.struct(F.lit(name).alias("column_name"), value.alias("value"), fits_type(value, kind).alias("fits"))
        for i, (name, kind) in enumerate(DUMP_COLUMNS[table])
        if kind != "string" and (value := _decode(F.element_at("raw", i + 1))) is not None
    ]
    found = insert_fields(lines, table).select("line_no", F.lit(table).alias("table_name"), F.explode(F.array(*values)).alias("v"))
    return found.where("v.value IS NOT NULL AND NOT v.fits").select("line_no", "table_name", "v.column_name", "v.value")


@job
def backup_type_violations(t: TableSet, out: str | None = None) -> DataFrame:
    """How many values of a backup's text don't fit their column's type, per table and column.

    The values themselves are written to `out` with their line numbers, since
    loading would turn them into NULLs.
    """
    out = out or fresh_folder(t.spark, "misfits")
    lines = t["dump_lines"].select("line_no", "text")
    found = misfits(lines, "customers").unionByName(misfits(lines, "order_details"))
    found.write.parquet(out)
    written = t.spark.read.schema(found.schema).parquet(out)
    return written.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("row_count"))


def _dump_rows_sql(table: str) -> str:
    prefix = insert_prefix(table)
    kinds = {"bigint": "BIGINT", "string": "VARCHAR", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}

    def decode(i: int) -> str:
        raw = f"raw[{i}]"
        text = (
            f"array_to_string(list_transform(string_split(substr({raw}, 2, length({raw}) - 2), '\\\\'), "
            f"lambda x: regexp_replace(x, '\\\\(.)', '\\1', 'g')), '\\')"
        )
        return f"CASE WHEN {raw} = 'NULL' THEN NULL WHEN starts_with({raw}, '''') THEN {text} ELSE {raw} END"

    selected = ", ".join(
        f"TRY_CAST({decode(i + 1)} AS {kinds.get(kind, kind.upper())}) AS {name}"
        for i, (name, kind) in enumerate(DUMP_COLUMNS[table])
    )
    return f"""
WITH l AS (SELECT text FROM dump_lines WHERE starts_with(text, '{prefix.replace("'", "''")}') AND ends_with(text, ');')),
t AS (SELECT unnest(regexp_extract_all(substr(text, {len(prefix) + 1}),
                                        '\\((?:''(?:[^''\\\\]|\\\\.)*''|[^''()])*\\)')) AS tup FROM l),
f AS (SELECT regexp_extract_all(substr(tup, 2, length(tup) - 2), '''(?:[^''\\\\]|\\\\.)*''|[^,'']+') AS raw FROM t)
SELECT {selected} FROM f
"""


DUMP_CUSTOMER_ROWS_SQL = _dump_rows_sql("customers")
DUMP_ORDER_DETAIL_ROWS_SQL = _dump_rows_sql("order_details")
