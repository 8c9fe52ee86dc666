"""Support from stored daily sketches against exact counts."""

import datetime as dt

import pytest
from conftest import rows_of, sf_dir, sql_rows
from pyspark.sql import functions as F

from trolley.plans import sketch_jobs as S

LINES = "basket_id long, item_id long, scanned_at timestamp"


def test_ranges_and_pairs(spark):
    day = lambda d, hour=9: dt.datetime(2026, 3, d, hour)
    lines = [
        (1, 10, day(1)), (1, 11, day(1)), (2, 10, day(1, 23)), (2, 10, day(2, 0)), (2, 10, day(2, 0)), (3, 10, day(3)), (3, 11, day(3)),
        (4, 12, day(4)), (None, 10, day(1)), (5, None, day(1)), (6, 10, None),
    ]
    sketches = S.daily_sketches(spark.createDataFrame(lines, LINES)).cache()
    support = lambda a, b: {r.item_id: r.support_estimate for r in S.support_between(sketches, dt.date(2026, 3, a), dt.date(2026, 3, b)).collect()}
    assert support(1, 2) == {10: 2, 11: 1}
    assert support(1, 31) == {10: 3, 11: 2, 12: 1}
    assert support(20, 25) == {}
    pairs = spark.createDataFrame([(10, 11), (10, 12), (10, 99)], "a long, b long")
    found = S.pair_support_between(sketches, pairs, dt.date(2026, 3, 1), dt.date(2026, 3, 4)).collect()
    assert {(r.a, r.b): r.support_estimate for r in found} == {(10, 11): 2, (10, 12): 0, (10, 99): 0}


def test_error_of_full_sketches(spark):
    ids = spark.range(300_000)
    day = F.timestamp_seconds(F.lit(1_772_500_000) + F.col("id") % 5 * 86_400)
    items = F.explode(F.when(F.col("id") % 3 == 0, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))
    sketches = S.daily_sketches(ids.select(F.col("id").alias("basket_id"), items.alias("item_id"), day.alias("scanned_at")))
    always = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    found = {r.item_id: r.support_estimate for r in S.support_between(sketches, *always).collect()}
    assert found == {1: pytest.approx(300_000, rel=0.04), 2: pytest.approx(100_000, rel=0.04)}
    pair = S.pair_support_between(sketches, spark.createDataFrame([(1, 2)], "a int, b int"), *always).first()
    assert pair.support_estimate == pytest.approx(100_000, abs=0.04 * 300_000)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_months_match_sql(spark, sf):
    assert rows_of(S.item_support_by_month(spark, sf_dir(sf))) == sql_rows(S.ITEM_SUPPORT_BY_MONTH_SQL, sf)
