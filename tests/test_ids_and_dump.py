"""Id assignment against a brute-force numbering, and backup-text parsing on tricky rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordersight.operators.ids import assign_ids
from ordersight.sources.dump import parse_inserts


def test_assign_ids_matches_a_global_numbering(spark):
    rows = [(None, 5), (7, 1), (None, 3), (None, None), (None, 3), (2, 9), (None, 8), (7, 4)] * 3
    df = spark.createDataFrame(rows, "id bigint, k bigint").repartition(5)
    got = assign_ids(df, "id", ["k"], partitions=4).collect()
    assert len(got) == len(rows)
    kept = sorted((r.id, r.k) for r in got if r.id <= 7)
    assert kept == sorted((i, k) for i, k in rows if i is not None)
    new = sorted((r.id, r.k) for r in got if r.id > 7)
    keys = sorted((k for i, k in rows if i is None), key=lambda k: (k is not None, k or 0))
    assert new == [(8 + n, k) for n, k in enumerate(keys)]


def test_assign_ids_without_existing_ids_starts_at_one(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a")], "id bigint, k string")
    assert sorted((r.k, r.id) for r in assign_ids(df, "id", ["k"]).collect()) == [("a", 1), ("b", 2)]


def test_dump_text_round_trips(spark):
    # Backup lines made up for the test: quoting, escapes, a cut-off line and an impossible date.
    lines = spark.createDataFrame(
        [
            (1, "INSERT INTO `customers` VALUES (1,'a),(b','O\\'Hara','NULL',NULL,''),"
                "(2,'back\\\\slash','x, y (z)','Zoë',' padded ','it\\'s');"),
            (2, "INSERT INTO `customers` VALUES (3,'cut','off'"),
            (3, "INSERT INTO `order_details` VALUES (1,10,NULL,1.5000,2.2500,0.15,'2024-04-31 10:00:00'),"
                "(2,11,5,2.0000,NULL,1,'2024-02-29 23:59:59');"),
        ],
        "line_no bigint, text string",
    )
    customers = sorted(tuple(r) for r in parse_inserts(lines, "customers").collect())
    assert customers == [
        (1, "a),(b", "O'Hara", "NULL", None, ""),
        (2, "back\\slash", "x, y (z)", "Zoë", " padded ", "it's"),
    ]
    details = sorted(tuple(r) for r in parse_inserts(lines, "order_details").collect())
    assert details == [
        (1, 10, None, Decimal("1.5000"), Decimal("2.2500"), 0.15, None),
        (2, 11, 5, Decimal("2.0000"), None, 1.0, dt.datetime(2024, 2, 29, 23, 59, 59)),
    ]


def test_assign_ids_spreads_a_large_group_of_identical_rows(spark):
    df = spark.createDataFrame([(None, 1)] * 400 + [(None, 0)] * 3 + [(5, 9)], "id bigint, k bigint")
    got = assign_ids(df, "id", ["k"], partitions=4)
    new = got.where("id > 5")
    assert sorted(r.id for r in new.collect()) == list(range(6, 409))
    assert sorted(r.id for r in new.where("k = 0").collect()) == [6, 7, 8]
