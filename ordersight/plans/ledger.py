"""Merging the stock-movement change feed into a stored current ledger.

The ledger holds one row per movement id, its latest version, in ranges of ids
(``sources.ranged``), so a merge rewrites only the ranges that its batch
touches.

Versions equal in id and modified date are identical, so merging a batch
twice, or the same rows split into any batches in any order, gives the same
ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators.dedup import current_versions
from ordersight.session import fresh_folder
from ordersight.sources import ranged
from ordersight.sources.tables import TableSet, job, schema_of

SCHEMA = schema_of("inventory_transactions")


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The current ledger; empty if nothing was merged yet."""
    return ranged.read(spark, store, SCHEMA)


def merge_ledger(
    batch: DataFrame, store: str, range_size: int = ranged.RANGE_SIZE, summary: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Merge a batch of movement versions into the ledger at `store`; returns the new ledger.

    `summary` turns a range's rows into rows stored beside it, as `ranged.merge` says.
    """
    ranged.merge(batch.select(*SCHEMA.fieldNames()), store, current_versions, range_size, summary)
    return read_ledger(batch.sparkSession, store)


@job
def ledger_upsert(t: TableSet, store: str | None = None) -> DataFrame:
    """The current ledger after merging the whole movement feed into `store`."""
    return merge_ledger(t["inventory_transactions"], store or fresh_folder(t.spark, "ledger"))


LEDGER_UPSERT_SQL = """
SELECT id, transaction_type, transaction_created_date, transaction_modified_date, product_id, quantity,
       purchase_order_id, customer_order_id, comments
FROM (SELECT DISTINCT * FROM inventory_transactions)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY transaction_modified_date DESC) = 1
"""
