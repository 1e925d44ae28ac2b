"""Exact money arithmetic and rounding on hand-picked values."""

from decimal import Decimal

from pyspark.sql import functions as F

from ordersight.functions.measures import mean_half_up, net_amount, ratio_half_even, whole_units


def test_net_amount_is_exact_for_awkward_discounts(spark):
    df = spark.createDataFrame(
        [(Decimal("3.0000"), Decimal("19.9900"), 0.0), (Decimal("2.5000"), Decimal("10.1000"), 0.15),
         (Decimal("7.0000"), Decimal("5.0000"), 1.0), (Decimal("1.0000"), None, 0.1)],
        "quantity decimal(18,4), unit_price decimal(19,4), discount double",
    )
    got = [r[0] for r in df.select(net_amount()).collect()]
    assert got == [Decimal("59.97"), Decimal("21.4625"), Decimal("0"), None]


def test_whole_units_round_half_to_even(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("3.5"),), (Decimal("-2.5"),), (Decimal("2.5001"),)],
                               "x decimal(38,12)")
    assert [r[0] for r in df.select(whole_units(F.col("x"))).collect()] == [2, 4, -2, 3]


def test_mean_half_up_is_exact(spark):
    # A fee total over its priced orders, and integer day totals over their counts.
    df = spark.createDataFrame(
        [(Decimal("0.1250"), 1, 0, 1), (Decimal("0.3750"), 3, -1, 4), (Decimal("1.0000"), 0, 3, 2)],
        "fees decimal(29,4), n bigint, days bigint, m bigint",
    )
    rows = df.select(
        mean_half_up(F.col("fees"), F.col("n"), 2, scale=4).alias("fee"),
        mean_half_up(F.col("days"), F.col("m"), 1).alias("days"),
    ).collect()
    assert [(r.fee, r.days) for r in rows] == [(0.13, 0.0), (0.13, -0.3), (None, 1.5)]


def test_ratio_half_even_rounds_exact_ties_to_even(spark):
    df = spark.createDataFrame(
        [(Decimal("12.25"), Decimal("100")), (Decimal("12.35"), Decimal("100")), (Decimal("1"), Decimal("3")),
         (Decimal("5"), Decimal("0")), (Decimal("-1"), Decimal("8"))],
        "a decimal(38,12), b decimal(38,12)",
    )
    got = [r[0] for r in df.select(ratio_half_even(F.col("a"), F.col("b"))).collect()]
    assert got == [12.2, 12.4, 33.3, None, -12.5]


def test_run_date_is_written_day_month_year(spark):
    import datetime as dt

    from ordersight.functions.measures import day_month_year
    from ordersight.plans.reports import report_title

    df = spark.createDataFrame([(dt.date(2025, 1, 31),)], "d date")
    assert df.select(day_month_year("d")).first()[0] == "31-01-2025"
    assert report_title(dt.date(2025, 2, 1)) == "Sales report 01-02-2025"
