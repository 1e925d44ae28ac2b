"""Product jobs: best sellers, category revenue, margins and supplier lists.

Lines are summed per product id before they meet the product table, so a
best seller that holds a large share of all lines is combined inside each
task and the join sees one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersight.functions.measures import month_key, net_unit_price, ratio_half_even, whole_units
from ordersight.plans.common import LINES_SQL, NET_SQL, ORDERS_SQL, lines, orders, priced_lines, product_sums
from ordersight.sources.tables import TableSet, job

QTY = "decimal(38,4)"


@job
def products_per_category(t: TableSet) -> DataFrame:
    """Products per category as stored (NULL a group), largest first."""
    return (
        t["products"]
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.desc("product_count"), F.asc_nulls_last("category"))
    )


PRODUCTS_PER_CATEGORY_SQL = "SELECT category, COUNT(*) AS product_count FROM products GROUP BY category"


def _name_sums(t: TableSet, *keys: str) -> DataFrame:
    """Units (and net) of lines with a known product, per product columns `keys`."""
    named = product_sums(t).join(
        t["products"].select(F.col("id").alias("product_id"), *keys), "product_id", "inner"
    )
    return named.groupBy(*keys).agg(F.sum("quantity").alias("quantity"), F.sum("net").alias("net"))


@job
def top_products_by_quantity(t: TableSet, n: int = 10) -> DataFrame:
    """The n product names with most units sold; ties by name, NULL last."""
    return (
        _name_sums(t, "product_name")
        .select("product_name", F.col("quantity").cast(QTY).alias("quantity"))
        .orderBy(F.desc_nulls_last("quantity"), F.asc_nulls_last("product_name"))
        .limit(n)
    )


TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT p.product_name, CAST(SUM(l.quantity) AS DECIMAL(38,4)) AS quantity
FROM {LINES_SQL} l JOIN products p ON l.product_id = p.id
GROUP BY p.product_name
ORDER BY quantity DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""


@job
def category_revenue_share(t: TableSet) -> DataFrame:
    """Revenue per category and its share of revenue over all lines, largest first.

    The denominator includes lines with no or unknown product, so shares may
    add up to less than 100. It is a one-row scalar subquery over the per-product
    sums, not a join.
    """
    total = product_sums(t).agg(F.sum("net")).scalar()
    return (
        _name_sums(t, "category")
        .withColumn("total", total)
        .select(
            "category",
            whole_units(F.col("net")).alias("revenue"),
            ratio_half_even(F.col("net"), F.col("total")).alias("share_pct"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH l AS (SELECT *, {NET_SQL} AS net FROM {LINES_SQL}),
tot AS (SELECT SUM(net) AS total FROM l)
SELECT p.category, CAST(round_even(SUM(l.net), 0) AS BIGINT) AS revenue,
       CASE WHEN MAX(tot.total) IS NULL OR MAX(tot.total) = 0 THEN NULL
            ELSE round_even(100 * SUM(l.net) / MAX(tot.total), 1) END AS share_pct
FROM l JOIN products p ON l.product_id = p.id, tot
GROUP BY p.category
"""


@job
def best_seller_per_category(t: TableSet) -> DataFrame:
    """Per category, the product name with most units; ties to the lower name, NULL last.

    One aggregation per category keeps the winner with ``min_by`` on a sort key
    and the category's units, both partial aggregates, so no category's rows
    are gathered into one task.
    """
    per_name = _name_sums(t, "category", "product_name")
    key = F.struct(-F.col("quantity"), F.col("product_name").isNull(), F.col("product_name"))
    best = per_name.groupBy("category").agg(
        F.min_by(F.struct("product_name", "quantity"), key).alias("best"),
        F.sum("quantity").alias("units"),
    )
    return best.select(
        "category",
        F.col("best.product_name").alias("product_name"),
        F.col("best.quantity").cast(QTY).alias("quantity"),
        ratio_half_even(F.col("best.quantity"), F.col("units"), scale=4).alias("share_pct"),
    )


BEST_SELLER_PER_CATEGORY_SQL = f"""
WITH s AS (
  SELECT p.category, p.product_name, SUM(l.quantity) AS quantity
  FROM {LINES_SQL} l JOIN products p ON l.product_id = p.id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY quantity DESC, product_name ASC NULLS LAST) AS rn,
             SUM(quantity) OVER (PARTITION BY category) AS units FROM s)
SELECT category, product_name, CAST(quantity AS DECIMAL(38,4)) AS quantity,
       CASE WHEN units = 0 THEN NULL ELSE round_even(100 * quantity / units, 1) END AS share_pct
FROM r WHERE rn = 1
"""


@job
def category_monthly_revenue(t: TableSet) -> DataFrame:
    """Discounted revenue and units per product category and month of order."""
    per_line = priced_lines(t, "order_id", "product_id")
    joined = per_line.join(orders(t, "order_date"), "order_id", "inner").join(
        t["products"].select(F.col("id").alias("product_id"), "category"), "product_id", "inner"
    )
    return joined.groupBy("category", month_key("order_date").alias("month")).agg(
        F.sum("quantity").cast(QTY).alias("quantity"), whole_units(F.sum("net")).alias("revenue")
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT p.category, strftime(o.order_date, '%Y-%m') AS month, CAST(SUM(l.quantity) AS DECIMAL(38,4)) AS quantity,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue
FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id JOIN products p ON l.product_id = p.id
GROUP BY 1, 2
"""


@job
def top_product_mix(t: TableSet, n: int = 10) -> DataFrame:
    """The n best-selling (name, category) pairs with the leader's margin and category shares.

    The window functions run only on the n kept rows.
    """
    top = (
        _name_sums(t, "product_name", "category")
        .orderBy(F.desc_nulls_last("quantity"), F.asc_nulls_last("product_name"), F.asc_nulls_last("category"))
        .limit(n)
    )
    order = Window.orderBy(F.desc_nulls_last("quantity"), F.asc_nulls_last("product_name"), F.asc_nulls_last("category"))
    ranked = top.withColumn("rank", F.row_number().over(order)).withColumn(
        "lead_over_next", F.col("quantity") - F.lead("quantity").over(order)
    )
    shares = ranked.withColumn("cat_units", F.sum("quantity").over(Window.partitionBy("category"))).withColumn(
        "all_units", F.sum("quantity").over(Window.partitionBy())
    )
    return shares.select(
        F.col("rank").cast("int").alias("rank"),
        "product_name",
        "category",
        F.col("quantity").cast(QTY).alias("quantity"),
        F.col("lead_over_next").cast(QTY).alias("lead_over_next"),
        ratio_half_even(F.col("cat_units"), F.col("all_units"), scale=4).alias("category_share_pct"),
    ).orderBy("rank")


TOP_PRODUCT_MIX_SQL = f"""
WITH s AS (
  SELECT p.product_name, p.category, SUM(l.quantity) AS quantity
  FROM {LINES_SQL} l JOIN products p ON l.product_id = p.id GROUP BY 1, 2),
top AS (SELECT *, row_number() OVER (ORDER BY quantity DESC NULLS LAST, product_name ASC NULLS LAST,
                                                 category ASC NULLS LAST) AS rank
        FROM s ORDER BY rank LIMIT 10)
SELECT CAST(rank AS INTEGER) AS rank, product_name, category, CAST(quantity AS DECIMAL(38,4)) AS quantity,
       CAST(quantity - lead(quantity) OVER (ORDER BY rank) AS DECIMAL(38,4)) AS lead_over_next,
       round_even(100 * SUM(quantity) OVER (PARTITION BY category) / SUM(quantity) OVER (), 1)
         AS category_share_pct
FROM top
"""


@job
def discontinued_product_sales(t: TableSet) -> DataFrame:
    """Sales still recorded for products marked discontinued."""
    stopped = t["products"].where(F.col("discontinued")).select(F.col("id").alias("product_id"), "product_name")
    per_line = priced_lines(t, "order_id", "product_id").join(stopped, "product_id", "inner")
    with_dates = per_line.join(orders(t, "order_date"), "order_id", "left")
    return with_dates.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast(QTY).alias("quantity"),
        whole_units(F.sum("net")).alias("revenue"),
        F.max("order_date").alias("last_order_date"),
    )


DISCONTINUED_PRODUCT_SALES_SQL = f"""
SELECT p.id AS product_id, p.product_name, COUNT(*) AS line_count, CAST(SUM(l.quantity) AS DECIMAL(38,4)) AS quantity,
       CAST(round_even(SUM({NET_SQL}), 0) AS BIGINT) AS revenue, MAX(o.order_date) AS last_order_date
FROM {LINES_SQL} l JOIN products p ON l.product_id = p.id AND p.discontinued
LEFT JOIN {ORDERS_SQL} o ON l.order_id = o.id
GROUP BY p.id, p.product_name
"""


@job
def price_below_cost_lines(t: TableSet) -> DataFrame:
    """Order lines whose discounted unit price is below the product's standard cost."""
    priced = lines(t, "order_id", "product_id", "unit_price", "discount").where(F.col("unit_price").isNotNull())
    costs = t["products"].select(F.col("id").alias("product_id"), "standard_cost")
    joined = priced.join(costs, "product_id", "inner").withColumn("net_unit_price", net_unit_price())
    return joined.where(F.col("net_unit_price") < F.col("standard_cost")).select(
        "id",
        "order_id",
        "product_id",
        "unit_price",
        "discount",
        "standard_cost",
        "net_unit_price",
        (F.col("standard_cost") - F.col("net_unit_price")).cast("decimal(38,8)").alias("shortfall"),
    )


PRICE_BELOW_COST_LINES_SQL = f"""
WITH l AS (SELECT *, CAST(unit_price * (1 - CAST(discount AS DECIMAL(9,4))) AS DECIMAL(38,8)) AS nup
           FROM {LINES_SQL} WHERE unit_price IS NOT NULL)
SELECT l.id, l.order_id, l.product_id, l.unit_price, l.discount, p.standard_cost,
       l.nup AS net_unit_price, CAST(p.standard_cost - l.nup AS DECIMAL(38,8)) AS shortfall
FROM l JOIN products p ON l.product_id = p.id
WHERE l.nup < p.standard_cost
"""

# Order line status codes and their names.
LINE_STATUS_NAMES = {0: "None", 1: "Allocated", 2: "Invoiced", 3: "Shipped", 4: "On Order", 5: "No Stock"}


@job
def line_status_summary(t: TableSet) -> DataFrame:
    """Order lines and units per line status name (unknown codes and NULL give NULL)."""
    names = F.create_map(*[x for k, v in LINE_STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (
        lines(t, "status_id", "quantity")
        .groupBy(names[F.col("status_id")].alias("status_name"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast(QTY).alias("quantity"))
    )


LINE_STATUS_SUMMARY_SQL = f"""
SELECT CASE status_id WHEN 0 THEN 'None' WHEN 1 THEN 'Allocated' WHEN 2 THEN 'Invoiced' WHEN 3 THEN 'Shipped'
                      WHEN 4 THEN 'On Order' WHEN 5 THEN 'No Stock' END AS status_name,
       COUNT(*) AS line_count, CAST(SUM(quantity) AS DECIMAL(38,4)) AS quantity
FROM {LINES_SQL} GROUP BY 1
"""


@job
def product_supplier_pairs(t: TableSet) -> DataFrame:
    """One row per product and distinct supplier id in its ';'-joined supplier list."""
    pieces = t["products"].select(
        F.col("id").alias("product_id"), F.posexplode(F.split("supplier_ids", ";")).alias("pos", "piece")
    )
    ids = pieces.select(
        "product_id",
        (F.col("pos") + 1).alias("position"),
        F.when(F.trim("piece").rlike("^[0-9]+$"), F.trim("piece").try_cast("bigint")).alias("supplier_id"),
    ).where(F.col("supplier_id").isNotNull())
    return ids.groupBy("product_id", "supplier_id").agg(F.min("position").cast("int").alias("position"))


PRODUCT_SUPPLIER_PAIRS_SQL = """
WITH p AS (SELECT id, unnest(string_split(supplier_ids, ';')) AS piece,
                  unnest(range(1, len(string_split(supplier_ids, ';')) + 1)) AS pos
           FROM products WHERE supplier_ids IS NOT NULL)
SELECT id AS product_id, TRY_CAST(trim(piece) AS BIGINT) AS supplier_id, CAST(MIN(pos) AS INTEGER) AS position
FROM p WHERE regexp_full_match(trim(piece), '[0-9]+') AND TRY_CAST(trim(piece) AS BIGINT) IS NOT NULL
GROUP BY 1, 2
"""


@job
def approx_top_products(t: TableSet, min_share: float = 1.0) -> DataFrame:
    """Products on at least `min_share` percent of all distinct lines with a product.

    Counting is one aggregation over the de-duplicated lines: each task
    combines its lines per product before the shuffle, so the exchange carries
    at most one row per product and task. The counts are exact, which is
    within any error bound asked of an estimate; the denominator is the sum of
    the same counts, read as a scalar subquery.
    """
    counts = (
        lines(t, "product_id")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("total", total).where(F.col("n") * F.lit(100.0) >= F.col("total") * F.lit(min_share)).select(
        "product_id",
        F.col("n").cast("double").alias("est_lines"),
        (F.col("n") * F.lit(100.0) / F.col("total")).alias("est_share"),
    )


@job
def product_pair_counts(t: TableSet, min_orders: int = 3) -> DataFrame:
    """Pairs of products bought together in at least `min_orders` orders, for cross-selling.

    Lines are grouped by order_id as stored; copies and repeated products in
    an order count once, lines without a product are ignored.
    """
    from ordersight.operators.cooccurrence import pair_counts

    baskets = t["order_details"].select("order_id", "product_id")
    pairs = pair_counts(baskets, "order_id", "product_id", min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("groups").alias("order_count")
    )


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS order_count
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""


@job
def product_margin_by_month(t: TableSet) -> DataFrame:
    """Per product and month of order: units, discounted revenue, cost at standard cost, and margin.

    Copies of a line or order id count once; lines join their order and
    product; lines without a price add units and cost but no revenue.
    Amounts are exact and rounded half to even to whole units on output.
    """
    per_line = priced_lines(t, "order_id", "product_id").join(orders(t, "order_date"), "order_id", "inner")
    monthly = per_line.groupBy("product_id", month_key("order_date").alias("month")).agg(
        F.sum("quantity").alias("quantity"), F.sum("net").alias("net")
    )
    costs = t["products"].select(F.col("id").alias("product_id"), "standard_cost")
    joined = monthly.join(costs, "product_id", "inner").withColumn(
        "cost", (F.col("quantity") * F.col("standard_cost")).cast("decimal(38,8)")
    )
    return joined.select(
        "product_id",
        "month",
        F.col("quantity").cast(QTY).alias("quantity"),
        whole_units(F.col("net")).alias("revenue"),
        whole_units(F.col("cost")).alias("cost"),
        whole_units(F.col("net") - F.col("cost")).alias("margin"),
    )


PRODUCT_MARGIN_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT l.product_id, strftime(o.order_date, '%Y-%m') AS month, SUM(l.quantity) AS quantity, SUM({NET_SQL}) AS net
  FROM {LINES_SQL} l JOIN {ORDERS_SQL} o ON l.order_id = o.id GROUP BY 1, 2),
c AS (SELECT m.*, CAST(m.quantity * p.standard_cost AS DECIMAL(38,8)) AS cost FROM m JOIN products p ON m.product_id = p.id)
SELECT product_id, month, CAST(quantity AS DECIMAL(38,4)) AS quantity, CAST(round_even(net, 0) AS BIGINT) AS revenue,
       CAST(round_even(cost, 0) AS BIGINT) AS cost, CAST(round_even(net - cost, 0) AS BIGINT) AS margin
FROM c
"""
