"""Physical plan shape: pruned scans, top-k, anti joins and no Python in revenue jobs."""

from ordersight.plans import products, purchasing, reports, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_jobs_stay_in_the_jvm_and_prune_columns(spark, sf001):
    plan = _plan(sales.customer_revenue(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "order_details" in line and "ReadSchema" in line]
    assert scan and all("date_allocated" not in line for line in scan)


def test_top_k_is_a_bounded_sort(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(sales.top_customers(spark, sf001))


def test_never_purchased_is_an_anti_join(spark, sf001):
    assert "LeftAnti" in _plan(purchasing.products_never_purchased(spark, sf001))


def test_lines_are_summed_before_meeting_products(spark, sf001):
    optimized = products.top_products_by_quantity(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0 and "Aggregate [product_id" in optimized[join_at:]


def test_top_n_per_country_is_limited_before_the_shuffle(spark, sf001):
    df = sales.top_customers_per_country(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_sections_share_one_scan_of_the_facts(spark, sf001):
    started = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    df = reports.report_dataset(spark, sf001)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) == started
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("order_details.parquet") == 1 and final.count("sales_orders.parquet") == 1
