"""The skew-safe scans against brute force, with buckets small enough that
sessions and look-backs cross many bucket edges."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadwatch.operators.sequences import expand_copies, gap_session_labels, gap_sessions, previous_elements
from roadwatch.operators.windows import count_windows
from tests.conftest import bag, rows_shuffled


def brute_sessions(points, gap):
    from collections import Counter

    copies = Counter(points)
    out = []
    for key in sorted({k for k, _ in points}):
        times = sorted({t for k, t in copies if k == key})
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            n += copies[(key, t)]
            prev = t
        out.append((key, start, prev, n))
    return bag(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-200, 400)), min_size=1, max_size=80),
       st.sampled_from([5, 31]), st.sampled_from([40, 64, 3600]))
def test_gap_sessions_match_brute_force(spark, points, gap, bucket):
    df = spark.createDataFrame(points, "k INT, time INT")
    agg = df.groupBy("k", "time").agg(F.count(F.lit(1)).alias("n"))
    got = gap_sessions(agg, ["k"], gap, [("n", "sum")], bucket_seconds=bucket).select("k", "start_time", "end_time", "n")
    assert bag(got.collect()) == brute_sessions(points, gap)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, 0, 1]), st.integers(-200, 400)), min_size=1, max_size=80),
       st.sampled_from([5, 31]), st.sampled_from([40, 64, 3600]))
def test_session_labels_match_brute_force(spark, points, gap, bucket):
    """Nulls are a key like any other, and times may repeat."""
    expected = []
    for key, time in points:
        start = time
        while earlier := [t for k, t in points if k == key and start - gap <= t < start]:
            start = min(earlier)
        expected.append((key, time, start))
    df = spark.createDataFrame(points, "k INT, time INT")
    assert bag(gap_session_labels(df, ["k"], gap, bucket_seconds=bucket).collect()) == bag(expected)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300)), min_size=0, max_size=60),
       st.integers(1, 5), st.sampled_from([7, 50, 3600]))
def test_count_windows_match_brute_force(spark, points, size, bucket):
    rows = [(k, t) for k, t in points]
    df = spark.createDataFrame(rows, "k INT, time INT")
    expected = []
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        expected += [(key, times[i - size + 1], times[i]) for i in range(size - 1, len(times))]
    got = count_windows(df, ["k"], size, bucket_seconds=bucket)
    assert bag(got.select("k", "time1", "time2").collect()) == bag(expected)


def test_keys_without_a_window_are_left_out_early(spark):
    reports = spark.range(20000).selectExpr("cast(if(id < 10, 0, id) as int) k", "cast(id as int) time")
    windows = count_windows(reports, ["k"])
    assert bag(windows.collect()) == bag([(0, t - 3, t) for t in range(3, 10)])
    assert rows_shuffled(windows) < 2.1 * 20000


def test_previous_elements_cross_empty_buckets(spark):
    rows = [(1, t) for t in [0, 5, 100, 1000, 1001, 5000]]
    df = spark.createDataFrame(rows, "k INT, time INT")
    got = previous_elements(df, ["k"], ["time"], [], 3, bucket_seconds=10).collect()
    prev = {r.time: [e.time for e in r._prev] for r in got}
    assert prev == {0: [], 5: [0], 100: [0, 5], 1000: [0, 5, 100], 1001: [5, 100, 1000], 5000: [100, 1000, 1001]}


def test_expand_copies_splits_huge_groups(spark):
    df = spark.createDataFrame([("a", 25), ("b", 3), ("c", 0)], "x STRING, n LONG")
    got = expand_copies(df, "n", chunk=4)
    assert bag(got.collect()) == bag([("a",)] * 25 + [("b",)] * 3)


def test_hot_key_spans_many_buckets(spark):
    # One key reporting every second for a long time, plus a few quiet keys.
    rng = random.Random(7)
    rows = [(0, t) for t in range(0, 20000)] + [(1, t) for t in range(0, 20000, 45)]
    rows += [(2, rng.randrange(0, 20000)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k INT, time INT")
    agg = df.groupBy("k", "time").agg(F.count(F.lit(1)).alias("n"))
    got = gap_sessions(agg, ["k"], 31, [("n", "sum")], bucket_seconds=600).select("k", "start_time", "end_time", "n")
    assert bag(got.collect()) == brute_sessions(rows, 31)


def test_expanded_copies_spread_over_tasks(spark):
    df = spark.createDataFrame([("hot", 50)], "x STRING, n LONG")
    spread = expand_copies(df, "n", chunk=5).select(F.spark_partition_id().alias("p"))
    counts = {r.p for r in spread.collect()}
    assert spread.count() == 50 and len(counts) > 1


def test_null_keys_are_kept(spark):
    df = spark.createDataFrame([(None, 0), (None, 10), (None, 100), (1, 0)], "k INT, time INT")
    labelled = {(r.k, r.time): r.start_time for r in gap_session_labels(df, ["k"], 31).collect()}
    assert labelled == {(None, 0): 0, (None, 10): 0, (None, 100): 100, (1, 0): 0}
    prev = previous_elements(df, ["k"], ["time"], [], 2).collect()
    assert {(r.k, r.time): [e.time for e in r._prev] for r in prev} == {
        (None, 0): [], (None, 10): [0], (None, 100): [0, 10], (1, 0): []
    }
