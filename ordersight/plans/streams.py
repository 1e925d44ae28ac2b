"""The streaming jobs run over a table set's files until caught up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from ordersight.session import fresh_folder
from ordersight.sources.tables import TableSet, job
from ordersight.streaming.ledger import run_stock_stream
from ordersight.streaming.order_lines import run_monthly_revenue


@job
def order_lines_stream_revenue(t: TableSet, work: str | None = None) -> DataFrame:
    """Monthly revenue from the order-line files read as a stream."""
    work = work or fresh_folder(t.spark, "line-stream")
    source = os.path.join(t.folder, "order_details*.parquet")
    return run_monthly_revenue(t.spark, source, t["sales_orders"], work)


@job
def ledger_stream_stock(t: TableSet, work: str | None = None) -> DataFrame:
    """Stock on hand per product from the movement files read as a stream."""
    work = work or fresh_folder(t.spark, "ledger-stream")
    return run_stock_stream(t.spark, os.path.join(t.folder, "inventory_transactions*.parquet"), work)


def _sql():
    from ordersight.plans.common import LEDGER_SQL
    from ordersight.plans.sales import MONTHLY_REVENUE_SQL

    stock = f"""
SELECT product_id,
       CAST(SUM(CASE WHEN transaction_type = 1 THEN quantity ELSE 0 END) AS BIGINT) AS purchased,
       CAST(SUM(CASE WHEN transaction_type = 2 THEN quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN transaction_type = 3 THEN quantity ELSE 0 END) AS BIGINT) AS on_hold,
       CAST(SUM(CASE WHEN transaction_type = 4 THEN quantity ELSE 0 END) AS BIGINT) AS waste,
       CAST(SUM(CASE WHEN transaction_type = 1 THEN quantity ELSE -quantity END) AS BIGINT) AS available
FROM {LEDGER_SQL} GROUP BY product_id
"""
    return MONTHLY_REVENUE_SQL, stock


ORDER_LINES_STREAM_REVENUE_SQL, LEDGER_STREAM_STOCK_SQL = _sql()
