"""Dense keys against a plain window rank, and the exact scalar functions."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.numeric import exact_avg, float_ratio
from starmart.operators.keys import dense_key

word = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", "b", "é", "ж", "日本", "z"]))


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(word, word), min_size=0, max_size=40), parts=st.sampled_from([1, 3, 8]))
def test_dense_key_equals_dense_rank(spark, rows, parts):
    df = spark.createDataFrame(rows, "a string, b string")
    got = sorted(map(tuple, dense_key(df, ["a", "b"], "k", partitions=parts).collect()), key=repr)
    w = Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    exp = df.distinct().select(F.dense_rank().over(w).cast("long").alias("k"), "a", "b")
    assert got == sorted(map(tuple, exp.collect()), key=repr)
    assert [r[0] for r in sorted(got)] == list(range(1, len(got) + 1))


def _avg6(total: Decimal, count: int) -> float:
    return float((total / count).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False), min_size=1, max_size=30))
def test_exact_avg_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m decimal(10,2)")
    got = df.agg(exact_avg(F.sum("m"), F.count("m"), 2).alias("a")).first().a
    assert got == _avg6(sum(values, Decimal(0)), len(values))


def test_exact_avg_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "m decimal(10,2)")
    assert df.agg(exact_avg(F.sum("m"), F.count("m"), 2).alias("a")).first().a is None


def test_float_ratio(spark):
    df = spark.createDataFrame([(1.0, 0), (0.0, 0), (-2.0, 0), (None, 1), (3.0, 2)], "n double, d int")
    got = [r.r for r in df.select(float_ratio("n", "d").alias("r")).collect()]
    assert got[0] == math.inf and math.isnan(got[1]) and got[2] == -math.inf and got[3] is None and got[4] == 1.5


def test_date_key_is_utc_epoch_seconds(spark):
    dates = [dt.date(1978, 1, 1), dt.date(2021, 1, 31), dt.date(2040, 2, 29), None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r.k for r in df.select(date_key("d").alias("k")).collect()]
    exp = [None if d is None else int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
           for d in dates]
    assert got == exp
