"""Properties that must hold whatever the data: exact rounding, prefixes, partition independence."""

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from ordersight.functions.measures import mean_half_up, ratio_half_even
from ordersight.plans import products, sales


def _round(value: Fraction, places: int, mode) -> float:
    exact = Decimal(value.numerator) / Decimal(value.denominator)
    return float(exact.quantize(Decimal(1).scaleb(-places), rounding=mode))


def test_ratio_and_mean_match_exact_fractions(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(300):
        a = Decimal(rng.randrange(-10**9, 10**9)).scaleb(-rng.randrange(0, 6))
        b = Decimal(rng.choice([1, 3, 7, 8, 40, 400, 12345])).scaleb(-rng.randrange(0, 4))
        s, n = rng.randrange(-10**6, 10**6), rng.randrange(1, 5000)
        rows.append((a, b, s, n))
    rows += [(Decimal("1.25"), Decimal("100"), 5, 2), (Decimal("-1.35"), Decimal("100"), -5, 2)]
    df = spark.createDataFrame(rows, "a decimal(38,12), b decimal(38,12), s bigint, n bigint")
    got = df.select(
        "a", "b", "s", "n",
        ratio_half_even(F.col("a"), F.col("b")).alias("r"),
        mean_half_up(F.col("s"), F.col("n"), 1).alias("m"),
    ).collect()
    for row in got:
        ratio = Fraction(row.a) * 100 / Fraction(row.b)
        assert row.r == _round(ratio, 1, ROUND_HALF_EVEN), row
        assert row.m == _round(Fraction(row.s, row.n), 1, ROUND_HALF_UP), row


def test_top_customers_is_a_prefix_of_customer_revenue(spark, sf001):
    ranked = [tuple(r) for r in sales.customer_revenue(spark, sf001).limit(20).collect()]
    top = [tuple(r) for r in sales.top_customers(spark, sf001, 20).collect()]
    assert top == ranked


def test_results_do_not_depend_on_partitioning(spark, odd):
    jobs = (sales.customer_revenue, sales.monthly_revenue, products.category_revenue_share, sales.employee_sales)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([sorted(map(tuple, job(spark, odd).collect()), key=repr) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sums_by_customer_employee_month_and_category_equal_the_total(spark):
    import datetime as dt

    from ordersight.plans.common import priced_lines
    from ordersight.plans.products import _name_sums
    from ordersight.plans.sales import _customer_sums, _monthly_sums
    from tests.tables import table_set

    rng = random.Random(3)
    orders = [
        {"id": i, "customer_id": rng.randrange(5), "employee_id": rng.randrange(3),
         "order_date": dt.datetime(2020 + rng.randrange(3), rng.randrange(1, 13), rng.randrange(1, 28))}
        for i in range(40)
    ]
    lines = [
        {"id": j, "order_id": rng.randrange(40), "product_id": rng.randrange(6),
         "quantity": Decimal(rng.randrange(1, 50)) / 2, "unit_price": Decimal(rng.randrange(1, 99999)).scaleb(-2),
         "discount": rng.choice([0.0, 0.05, 0.15, 1.0])}
        for j in range(300)
    ]
    t = table_set(
        spark,
        customers=[{"id": i, "first_name": "F", "last_name": str(i)} for i in range(5)],
        employees=[{"id": i, "first_name": "E", "last_name": str(i)} for i in range(3)],
        products=[{"id": i, "category": f"c{i % 3}", "product_name": f"p{i}", "discontinued": False,
                   "list_price": Decimal(1)} for i in range(6)],
        sales_orders=orders,
        order_details=lines + lines[:20],
    )
    total = priced_lines(t).agg(F.sum("net")).first()[0]
    by_customer = _customer_sums(t).agg(F.sum("net")).first()[0]
    by_month = _monthly_sums(t).agg(F.sum("net")).first()[0]
    by_category = _name_sums(t, "category").agg(F.sum("net")).first()[0]
    employees = sales.employee_sales(t).agg(F.sum("order_count")).first()[0]
    assert total == by_customer == by_month == by_category
    assert employees == len({line["order_id"] for line in lines})
