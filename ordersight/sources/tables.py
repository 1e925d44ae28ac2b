"""Declared schemas of the order database and a lazy bundle of its tables.

Every table is read with an explicit schema, so no job pays for schema
inference and every job sees the same types whatever the files hold. The
bundle is lazy: naming a table builds a scan, and Catalyst prunes the scan to
the columns and row groups a job actually uses.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Mapping

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column lists of the stored tables, in stored order, as Spark DDL.
TABLE_DDL: dict[str, str] = {
    "customers": (
        "id BIGINT, company STRING, last_name STRING, first_name STRING, email_address STRING, "
        "job_title STRING, business_phone STRING, mobile_phone STRING, address STRING, city STRING, "
        "state_province STRING, zip_postal_code STRING, country_region STRING, notes STRING"
    ),
    "employees": (
        "id BIGINT, company STRING, last_name STRING, first_name STRING, email_address STRING, "
        "job_title STRING, business_phone STRING, city STRING, country_region STRING"
    ),
    "shippers": (
        "id BIGINT, company STRING, last_name STRING, first_name STRING, business_phone STRING, "
        "city STRING, country_region STRING"
    ),
    "suppliers": (
        "id BIGINT, company STRING, last_name STRING, first_name STRING, job_title STRING, "
        "business_phone STRING, city STRING, country_region STRING"
    ),
    "products": (
        "supplier_ids STRING, id BIGINT, product_code STRING, product_name STRING, description STRING, "
        "standard_cost DECIMAL(19,4), list_price DECIMAL(19,4), reorder_level INT, target_level INT, "
        "quantity_per_unit STRING, discontinued BOOLEAN, minimum_reorder_quantity INT, category STRING"
    ),
    "sales_orders": (
        "id BIGINT, employee_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, "
        "shipped_date TIMESTAMP_NTZ, shipper_id BIGINT, ship_name STRING, ship_address STRING, "
        "ship_city STRING, ship_state_province STRING, ship_zip_postal_code STRING, "
        "ship_country_region STRING, shipping_fee DECIMAL(19,4), taxes DECIMAL(19,4), "
        "payment_type STRING, paid_date TIMESTAMP_NTZ, notes STRING, tax_rate DOUBLE, "
        "tax_status_id TINYINT, status_id TINYINT"
    ),
    "order_details": (
        "id BIGINT, order_id BIGINT, product_id BIGINT, quantity DECIMAL(18,4), "
        "unit_price DECIMAL(19,4), discount DOUBLE, status_id INT, date_allocated TIMESTAMP_NTZ, "
        "purchase_order_id BIGINT, inventory_id BIGINT"
    ),
    "purchase_orders": (
        "id BIGINT, supplier_id BIGINT, created_by BIGINT, submitted_date TIMESTAMP_NTZ, "
        "creation_date TIMESTAMP_NTZ, status_id INT, expected_date TIMESTAMP_NTZ, "
        "shipping_fee DECIMAL(19,4), taxes DECIMAL(19,4), payment_date TIMESTAMP_NTZ, "
        "payment_amount DECIMAL(19,4), payment_method STRING, notes STRING, approved_by BIGINT, "
        "approved_date TIMESTAMP_NTZ, submitted_by BIGINT"
    ),
    "purchase_order_details": (
        "id BIGINT, purchase_order_id BIGINT, product_id BIGINT, quantity DECIMAL(18,4), "
        "unit_cost DECIMAL(19,4), date_received TIMESTAMP_NTZ, posted_to_inventory BOOLEAN, "
        "inventory_id BIGINT"
    ),
    "inventory_transactions": (
        "id BIGINT, transaction_type TINYINT, transaction_created_date TIMESTAMP_NTZ, "
        "transaction_modified_date TIMESTAMP_NTZ, product_id BIGINT, quantity INT, "
        "purchase_order_id BIGINT, customer_order_id BIGINT, comments STRING"
    ),
    "invoices": (
        "id BIGINT, order_id BIGINT, invoice_date TIMESTAMP_NTZ, due_date TIMESTAMP_NTZ, "
        "tax DECIMAL(19,4), shipping DECIMAL(19,4), amount_due DECIMAL(19,4)"
    ),
    "sales_reports": (
        "group_by STRING, display STRING, title STRING, filter_row_source STRING, is_default BOOLEAN"
    ),
    "dump_lines": "line_no BIGINT, text STRING",
}

# The twelve tables that whole-set jobs cover, in their order. Suppliers are only looked up.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in TABLE_DDL if name != "suppliers")

# Primary key of each table.
PRIMARY_KEYS: dict[str, str] = {name: "id" for name in TABLE_NAMES}
PRIMARY_KEYS["sales_reports"] = "group_by"
PRIMARY_KEYS["dump_lines"] = "line_no"

# Foreign keys as (child table, child column, parent table); the parent side is its id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "employee_id", "employees"),
    ("sales_orders", "shipper_id", "shippers"),
    ("order_details", "order_id", "sales_orders"),
    ("order_details", "product_id", "products"),
    ("purchase_orders", "created_by", "employees"),
    ("purchase_order_details", "purchase_order_id", "purchase_orders"),
    ("purchase_order_details", "product_id", "products"),
    ("inventory_transactions", "product_id", "products"),
    ("inventory_transactions", "purchase_order_id", "purchase_orders"),
    ("inventory_transactions", "customer_order_id", "sales_orders"),
    ("invoices", "order_id", "sales_orders"),
)


_SIMPLE_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "TINYINT": ByteType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "DOUBLE": DoubleType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    decimal = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    return DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[name]


@functools.cache
def schema_of(name: str) -> StructType:
    """The declared schema of one table (built without a running session)."""
    columns = re.findall(r"(\w+) ((?:DECIMAL\(\d+,\d+\))|\w+)", TABLE_DDL[name])
    return StructType([StructField(column, _type(kind), True) for column, kind in columns])


class TableSet:
    """Lazy, name-addressed bundle of the order database's tables.

    Tables come from ``<folder>/<name>.parquet`` read with the declared schema,
    unless a frame is supplied for that name (tests and derived inputs).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, tables: tuple[str, ...] = TABLE_NAMES) -> TableSet:
        """A bundle over catalog tables ``database.<name>``, such as those made by schema creation."""
        return cls(spark, None, {name: spark.table(f"`{database}`.`{name}`") for name in tables})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.folder is None:
            raise KeyError(f"no frame or folder for table {name!r}")
        path = os.path.join(self.folder, f"{name}.parquet")
        reader = self.spark.read
        if name in TABLE_DDL:
            reader = reader.schema(schema_of(name))
        return reader.parquet(path)

    def stored(self, name: str) -> DataFrame:
        """A table as it is stored, with its own columns, order and types."""
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def names(self) -> list[str]:
        """All tables of the bundle: the supplied frames and those in the folder."""
        found = {name for name in self._frames if " " not in name}
        if self.folder is not None:
            pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, "*.parquet"))
            files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
            found |= {f.getPath().getName().removesuffix(".parquet") for f in files}
        return sorted(found)

    def with_frames(self, **frames: DataFrame) -> TableSet:
        """A bundle that reads like this one but with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return TableSet(self.spark, self.folder, merged)

    def distinct(self, name: str) -> DataFrame | None:
        """A de-duplicated copy of table `name` shared by several jobs, if one was attached."""
        return self._frames.get(f"distinct {name}")

    def with_distinct(self, **frames: DataFrame) -> TableSet:
        """A bundle whose jobs read these de-duplicated tables instead of de-duplicating again."""
        return self.with_frames(**{f"distinct {name}": df for name, df in frames.items()})


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job over a TableSet also be called as ``fn(spark, folder, ...)``."""

    @functools.wraps(fn)
    def wrapper(first, *args, **kwargs):
        if isinstance(first, SparkSession):
            folder, *rest = args
            return fn(TableSet(first, folder), *rest, **kwargs)
        return fn(first, *args, **kwargs)

    wrapper.is_job = True
    return wrapper
