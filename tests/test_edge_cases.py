"""Jobs on small hand-made tables that exercise the cases the real data may not."""

import datetime as dt
from decimal import Decimal

from ordersight.plans import fulfilment, products, sales
from tests.tables import table_set

D = Decimal
T = dt.datetime


def _shop(spark, **extra):
    tables = dict(
        customers=[
            {"id": 1, "first_name": "Ana", "last_name": "Ruiz", "country_region": "Spain"},
            {"id": 2, "first_name": "Ana", "last_name": "Ruiz", "country_region": "Spain"},
            {"id": 3, "first_name": None, "last_name": "Okafor", "country_region": None},
        ],
        employees=[{"id": 10, "first_name": "Lee", "last_name": "Wong"}],
        shippers=[{"id": 1, "company": "Falcon"}, {"id": 2, "company": "Falcon"}, {"id": 3, "company": "Falcon "}],
        products=[
            {"id": 100, "product_name": "Tea", "category": "Hot Drinks", "discontinued": False, "list_price": D(1)},
            {"id": 101, "product_name": "Tea", "category": "Hot Drinks", "discontinued": False, "list_price": D(1)},
            {"id": 102, "product_name": "Cake", "category": None, "discontinued": True, "list_price": D(1),
             "reorder_level": 10, "target_level": 40},
        ],
        sales_orders=[
            {"id": 1, "customer_id": 1, "employee_id": 10, "shipper_id": 1, "order_date": T(2023, 5, 1, 23, 59),
             "shipped_date": T(2023, 5, 2, 0, 1), "shipping_fee": D("0.1250"), "status_id": 0},
            {"id": 1, "customer_id": 1, "employee_id": 10, "shipper_id": 1, "order_date": T(2023, 5, 1, 23, 59),
             "shipped_date": T(2023, 5, 2, 0, 1), "shipping_fee": D("0.1250"), "status_id": 0},
            {"id": 2, "customer_id": 2, "employee_id": 10, "shipper_id": 2, "order_date": T(2024, 5, 3),
             "shipped_date": None, "status_id": 1},
            {"id": 3, "customer_id": 3, "shipper_id": 3, "order_date": T(2024, 6, 1), "shipped_date": T(2024, 6, 4)},
            {"id": 4, "customer_id": 1, "order_date": T(2024, 6, 2)},
        ],
        order_details=[
            {"id": 1, "order_id": 1, "product_id": 100, "quantity": D(1), "unit_price": D("2.5"), "discount": 0.0},
            {"id": 1, "order_id": 1, "product_id": 100, "quantity": D(1), "unit_price": D("2.5"), "discount": 0.0},
            {"id": 2, "order_id": 2, "product_id": 101, "quantity": D(1), "unit_price": D("3.5"), "discount": 0.0},
            {"id": 3, "order_id": 2, "product_id": 102, "quantity": D(5), "unit_price": None, "discount": 0.0},
            {"id": 4, "order_id": 3, "product_id": None, "quantity": D(2), "unit_price": D(10), "discount": 0.5},
            {"id": 5, "order_id": 3, "product_id": 102, "quantity": D(4), "unit_price": D(1), "discount": 1.0},
        ],
    )
    tables.update(extra)
    return table_set(spark, **tables)


def test_namesakes_stay_apart_and_null_names_stay(spark):
    rows = {r.customer_id: (r.customer_name, r.revenue) for r in sales.customer_revenue(_shop(spark)).collect()}
    assert rows == {1: ("Ana Ruiz", 2), 2: ("Ana Ruiz", 4), 3: (None, 10)}


def test_products_sharing_a_name_merge_and_null_price_counts_units(spark):
    rows = [tuple(r) for r in products.top_products_by_quantity(_shop(spark)).collect()]
    assert rows == [("Cake", D("9.0000")), ("Tea", D("2.0000"))]


def test_kpis_count_lines_without_product(spark):
    row = sales.sales_kpis(_shop(spark)).first()
    assert (row.revenue, row.quantity) == (16, D("13.0000"))


def test_empty_lines_give_one_row_of_nulls(spark):
    row = sales.sales_kpis(_shop(spark, order_details=[])).collect()
    assert [tuple(r) for r in row] == [(None, None)]


def test_category_share_denominator_includes_unknown_products(spark):
    rows = {r.category: (r.revenue, r.share_pct) for r in products.category_revenue_share(_shop(spark)).collect()}
    assert rows == {"Hot Drinks": (6, 37.5), None: (0, 0.0)}


def test_top_k_tie_goes_to_lower_id(spark):
    rows = [r.customer_id for r in sales.top_customers(_shop(spark), 1).collect()]
    assert rows == [3]
    tied = _shop(spark, order_details=[
        {"id": 1, "order_id": 1, "product_id": 100, "quantity": D(1), "unit_price": D(5), "discount": 0.0},
        {"id": 2, "order_id": 2, "product_id": 100, "quantity": D(1), "unit_price": D(5), "discount": 0.0},
    ])
    assert [r.customer_id for r in sales.top_customers(tied, 1).collect()] == [1]


def test_employee_counts_each_order_once(spark):
    rows = [tuple(r) for r in sales.employee_sales(_shop(spark)).collect()]
    assert rows == [(10, "Lee Wong", 2, 6)]


def test_lead_time_ignores_time_of_day_and_merges_names_as_stored(spark):
    rows = {r.company: r.avg_days for r in fulfilment.shipper_lead_time(_shop(spark)).collect()}
    assert rows == {"Falcon": 1.0, "Falcon ": 3.0}
    usage = {r.shipper_id: (r.shipment_count, r.avg_fee) for r in fulfilment.shipper_usage(_shop(spark)).collect()}
    assert usage == {1: (1, 0.13), 2: (1, None), 3: (1, None)}


def test_same_month_in_two_years_gives_two_rows(spark):
    rows = {(r.year, r.month_name): r.revenue for r in sales.revenue_by_month_name(_shop(spark)).collect()}
    assert rows == {(2023, "May"): 2, (2024, "May"): 4, (2024, "June"): 10}


def test_customer_sums_add_up_to_the_total(spark):
    shop = _shop(spark)
    assert sum(r.revenue for r in sales.customer_revenue(shop).collect()) == sales.sales_kpis(shop).first().revenue
