"""Runs that create invoices, purchase orders, allocations and stock movements, on small hand-written tables."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from ordersight.plans import processing
from ordersight.sources import growing, versions
from ordersight.sources.tables import schema_of
from tests.tables import table_set

DAY = dt.datetime(2024, 5, 1)


def order(id, days=0, **more):
    return {"id": id, "order_date": DAY + dt.timedelta(days=days), **more}


def line(id, order_id, product_id, quantity, status_id, price="2", discount=0.0):
    return {"id": id, "order_id": order_id, "product_id": product_id, "quantity": Decimal(quantity), "status_id": status_id,
            "unit_price": None if price is None else Decimal(price), "discount": discount}


def movement(id, product_id, quantity, kind=1, edited=0):
    at = DAY + dt.timedelta(days=edited)
    return {"id": id, "transaction_type": kind, "transaction_created_date": DAY, "transaction_modified_date": at, "product_id": product_id, "quantity": quantity}


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_back_orders_are_filled_in_queue_order(spark):
    t = table_set(
        spark,
        sales_orders=[order(1, 2), order(2, 1), order(3, 1), order(3, 1)],
        order_details=[
            line(10, 1, 7, "3", 5), line(11, 2, 7, "4", 4), line(12, 3, 7, "2", 5), line(12, 3, 7, "2", 5),  # a copy
            line(13, 3, 7, "1", 1), line(14, 99, 7, "1", 4), line(15, 1, None, "1", 4), line(16, 1, 8, "1", 4), line(17, 2, 7, "0", 4),
        ],
        inventory_transactions=[movement(1, 7, 9), movement(1, 7, 8, edited=1), movement(2, 7, 2, kind=3)],
    )
    got = processing.fill_back_orders(t)
    assert rows(got, "id", "needed", "available", "new_status_id") == [
        (10, Decimal("9.0000"), 6, 5), (11, Decimal("4.0000"), 6, 1), (12, Decimal("6.0000"), 6, 1), (16, Decimal("1.0000"), 0, 4), (17, Decimal("4.0000"), 6, 1),
    ]


def test_a_second_billing_run_bills_nothing(spark, tmp_path):
    t = table_set(
        spark,
        sales_orders=[order(5, taxes=Decimal("1"), shipping_fee=None), order(5, taxes=Decimal("1")), order(6), order(7), order(8), order(4)],
        order_details=[
            line(1, 5, 1, "3", 1, "1.005", 0.5), line(2, 5, 1, "1", 3, None), line(3, 6, 1, "1", 1), line(4, 6, 1, "1", None),
            line(5, 8, 1, "1", 2), line(6, 4, 1, "0.5", 1, "0.05"),
        ],
        invoices=[{"id": 40, "order_id": 8, "invoice_date": DAY}, {"id": None, "order_id": None, "invoice_date": DAY}],
    )
    store, out = str(tmp_path / "invoices"), str(tmp_path / "refused")
    billed = processing.invoice_run(t, store, out)
    # 1.5075 + 1 and 0.025, which rounds to the even cent.
    assert rows(billed, "id", "order_id", "tax", "shipping", "amount_due") == [
        (41, 4, Decimal("0.0000"), Decimal("0.0000"), Decimal("0.0200")), (42, 5, Decimal("1.0000"), Decimal("0.0000"), Decimal("2.5100")),
    ]
    refused = versions.read_latest(spark, out + "/refused")
    assert rows(refused, "order_id", "reason") == [(6, "stock not allocated"), (7, "no lines")]
    assert processing.invoice_run(t, store).count() == 0
    assert growing.read(spark, store, schema_of("invoices")).count() == 4


def test_restocking_orders_once_per_supplier(spark, tmp_path):
    product = lambda id, suppliers, **more: {"id": id, "supplier_ids": suppliers, "reorder_level": 5, "target_level": 20, "standard_cost": Decimal("3"), **more}
    t = table_set(
        spark,
        suppliers=[{"id": 2}, {"id": 3}],
        products=[
            product(1, "9; 3 ;2"), product(2, "2"), product(3, "3x;7"), product(4, None), product(5, "3", target_level=None),
            product(6, "3", minimum_reorder_quantity=50), product(7, "3", reorder_level=None), product(8, "2"), product(9, "2"),
        ],
        inventory_transactions=[movement(1, 1, 4), movement(2, 9, 5)],
        purchase_orders=[{"id": 70, "status_id": None}, {"id": 60, "status_id": 3}],
        purchase_order_details=[{"id": 5, "purchase_order_id": 70, "product_id": 8}, {"id": 6, "purchase_order_id": 60, "product_id": 2}],
    )
    out = str(tmp_path / "restocking")
    got = processing.restock_purchase_orders(t, out)
    assert rows(got, "product_id", "outcome", "purchase_order_id", "supplier_id", "quantity") == [
        (1, "ordered", 72, 3, 16), (2, "ordered", 71, 2, 20), (3, "no_supplier", None, None, 20), (4, "no_supplier", None, None, 20),
        (5, "no_quantity", None, 3, None), (6, "ordered", 72, 3, 50),
    ]
    path = versions.latest(spark, out)[1]
    heads, lines = (spark.read.parquet(f"{path}/{name}") for name in ("purchase_orders", "purchase_order_details"))
    assert rows(heads, "id", "supplier_id", "status_id") == [(71, 2, 0), (72, 3, 0)]
    assert rows(lines, "id", "purchase_order_id", "product_id") == [(7, 71, 2), (8, 72, 1), (9, 72, 6)]
    # What was ordered is on its way, so the next run orders nothing.
    after = t.with_frames(purchase_orders=t["purchase_orders"].unionByName(heads), purchase_order_details=t["purchase_order_details"].unionByName(lines))
    assert processing.restock_purchase_orders(after).where("outcome = 'ordered'").count() == 0


def test_receipts_are_posted_once(spark, tmp_path):
    received = lambda id, product, quantity, **more: {"id": id, "purchase_order_id": 1, "product_id": product, "quantity": Decimal(quantity), "date_received": DAY, "posted_to_inventory": False, **more}
    t = table_set(
        spark,
        products=[{"id": 1}],
        purchase_orders=[{"id": 1}],
        purchase_order_details=[
            received(9, 1, "4"), received(3, 1, "2"), received(4, 1, "2.5"), received(5, None, "1"), received(6, 8, "1"),
            received(7, 1, "1", purchase_order_id=5), received(8, 1, "1", date_received=None), received(10, 1, "1", posted_to_inventory=True),
        ],
        inventory_transactions=[movement(30, 1, 5)],
    )
    store, out = str(tmp_path / "ledger"), str(tmp_path / "receipts")
    got = processing.post_receipts(t, store, out)
    assert rows(got, "id", "outcome", "inventory_id") == [
        (3, "posted", 31), (4, "refused", None), (5, "refused", None), (6, "refused", None), (7, "refused", None), (9, "posted", 32),
    ]
    ledger = growing.read(spark, store, schema_of("inventory_transactions"))
    assert ledger.where("transaction_type = 1").agg(F.sum("quantity")).first()[0] == 11
    # A run over the same tables, as after one that was lost, gives the same answer and books nothing twice.
    assert rows(processing.post_receipts(t, store), "id", "outcome", "inventory_id") == rows(got, "id", "outcome", "inventory_id")
    assert growing.read(spark, store, schema_of("inventory_transactions")).count() == 3
    posted = spark.read.parquet(versions.latest(spark, out)[1] + "/posted")
    lines = t["purchase_order_details"].join(posted.select("id"), "id", "left_anti").unionByName(posted)
    again = processing.post_receipts(t.with_frames(purchase_order_details=lines), store)
    assert again.where("outcome = 'posted'").count() == 0
