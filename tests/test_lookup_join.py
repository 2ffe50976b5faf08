"""The hot-key split of lookup_join gives exactly a plain left join."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tractionlab.operators.keys import lookup_join


def brute_left_join(rows, lookup):
    """Each row with the lookup value of its key (None when absent); null keys match a null lookup key."""
    table = dict(lookup)
    return Counter((k, v, table.get(k)) for k, v in rows)


def skewed_rows(seed):
    rng = random.Random(seed)
    rows = [("hot", i % 7) for i in range(400)]
    rows += [(None, i % 3) for i in range(150)]
    rows += [(rng.choice(["a", "b", "c", "d", "missing", None]), rng.randint(0, 5)) for _ in range(200)]
    rows += rows[:25]
    rng.shuffle(rows)
    return rows


LOOKUP = [("hot", "north"), ("a", "east"), ("b", None), ("c", "west"), ("d", "east")]


@pytest.mark.parametrize("hot_keys", [0, 1, 2, 3, 50])
def test_equals_plain_left_join(spark, hot_keys):
    rows = skewed_rows(hot_keys)
    df = spark.createDataFrame(rows, "key string, v int")
    lk = spark.createDataFrame(LOOKUP, "key string, region string")
    got = lookup_join(df, lk, ["key"], hot_keys=hot_keys, spread=5)
    assert got.columns == ["key", "v", "region"]
    assert Counter(tuple(r) for r in got.collect()) == brute_left_join(rows, LOOKUP)


def test_given_counts_and_composite_keys(spark):
    rows = [(1, "x", i) for i in range(100)] + [(2, "x", 1), (1, "y", 2), (None, "x", 3), (3, None, 4)]
    df = spark.createDataFrame(rows, "k1 int, k2 string, v int")
    lk = spark.createDataFrame([(1, "x", 10), (1, "y", 11), (None, "x", 12)], "k1 int, k2 string, w int")
    counts = df.groupBy("k1", "k2").count().withColumnRenamed("count", "rows")
    got = lookup_join(df, lk, ["k1", "k2"], counts=counts, hot_keys=2)
    table = {(1, "x"): 10, (1, "y"): 11, (None, "x"): 12}
    want = Counter((a, b, v, table.get((a, b))) for a, b, v in rows)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_hot_rows_are_spread_over_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(2000)] + [("cold", 0)], "key string, v int")
    lk = spark.createDataFrame([("hot", 1), ("cold", 2)], "key string, w int")
    got = lookup_join(df, lk, ["key"], hot_keys=1, spread=8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = got.rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 2001
    assert max(sizes) < 2000


def test_lookup_column_clash_is_rejected(spark):
    df = spark.createDataFrame([("a", 1)], "key string, w int")
    lk = spark.createDataFrame([("a", 2)], "key string, w int")
    with pytest.raises(ValueError):
        lookup_join(df, lk, ["key"])
    with pytest.raises(ValueError):
        lookup_join(df, lk.withColumnRenamed("w", "x"), ["key"], hot_keys=-1)


def test_counts_carried_by_the_lookup(spark):
    rows = [("u", i) for i in range(50)] + [("v", 1), ("w", 2), ("w", 2)]
    df = spark.createDataFrame(rows, "user string, v int")
    lk = df.groupBy("user").agg({"v": "min", "*": "count"}).toDF("user", "first_v", "rows")
    got = lookup_join(df, lk, ["user"], count_column="rows", hot_keys=1, spread=4)
    assert got.columns == ["user", "v", "first_v"]
    firsts = {"u": 0, "v": 1, "w": 2}
    assert Counter(tuple(r) for r in got.collect()) == Counter((u, v, firsts[u]) for u, v in rows)


def test_exact_copies_of_a_hot_row_are_spread(spark):
    # One row delivered 6400 times, over 64 input splits: copies within a
    # split share a salt, so they scatter split by split.
    df = spark.createDataFrame([("hot", 7)] * 6400 + [("cold", 0)], "key string, v int").repartition(64)
    lk = spark.createDataFrame([("hot", 1), ("cold", 2)], "key string, w int")
    got = lookup_join(df, lk, ["key"], hot_keys=1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = got.rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 6401
    assert sum(1 for n in sizes if n) >= 6
    assert max(sizes) < 3200
    assert Counter(tuple(r) for r in got.collect()) == Counter([("hot", 7, 1)] * 6400 + [("cold", 0, 2)])


@settings(max_examples=12, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "z", None]), st.sampled_from([1, 2, None]), st.integers(0, 3)), max_size=60),
    present=st.sets(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from([1, 2, None])), max_size=8),
    hot_keys=st.integers(0, 4),
    spread=st.sampled_from([None, 1, 3]),
)
def test_any_split_equals_plain_left_join(spark, rows, present, hot_keys, spread):
    df = spark.createDataFrame(rows, "k1 string, k2 int, v int")
    table = {key: i for i, key in enumerate(sorted(present, key=str))}
    lk = spark.createDataFrame([(a, b, w) for (a, b), w in table.items()], "k1 string, k2 int, w int")
    got = lookup_join(df, lk, ["k1", "k2"], hot_keys=hot_keys, spread=spread)
    want = Counter((a, b, v, table.get((a, b))) for a, b, v in rows)
    assert Counter(tuple(r) for r in got.collect()) == want
