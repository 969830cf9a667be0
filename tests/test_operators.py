"""Generic operators against straightforward equivalents on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from chequered.operators.extremes import rows_at_extreme
from chequered.operators.graph import min_label_components
from chequered.operators.running import running_totals


def test_running_totals_equal_a_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for key in range(4):
        for tie in range(60):
            day = (None if rng.random() < 0.1
                   else dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(20)))
            rows.append((key % 2, key, day, tie, rng.choice([None, 1.5, 2.0, -1.0])))
    df = spark.createDataFrame(rows, "a INT, b INT, d DATE, t INT, v DOUBLE")
    got = running_totals(df, ["a", "b"], "d", "t",
                         {"total": F.coalesce("v", F.lit(0.0)), "n": F.lit(1)})
    window = (Window.partitionBy("a", "b").orderBy(F.col("d").asc_nulls_last(), "t")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.select("*", F.sum(F.coalesce("v", F.lit(0.0))).over(window).alias("total"),
                     F.count(F.lit(1)).over(window).alias("n"))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_extremes_keep_ties_both_ways(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 3), (2, None), (2, 7)], "k INT, v INT")
    for few in (True, False):
        top = sorted(map(tuple, rows_at_extreme(df, ["k"], "v", "max", few).collect()))
        assert top == [(1, 5), (1, 5), (2, 7)]
        low = sorted(map(tuple, rows_at_extreme(df, ["k"], "v", "min", few).collect()))
        assert low == [(1, 3), (2, 7)]


def test_components_match_a_union_find(spark):
    rng = random.Random(3)
    memberships = [(rng.randrange(40), rng.randrange(15), rng.randrange(2)) for _ in range(70)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    groups = {}
    for member, g1, g2 in memberships:
        first = groups.setdefault((g1, g2), member)
        a, b = find(member), find(first)
        parent[max(a, b)] = min(a, b)
    want = {}
    for member, _, _ in memberships:
        root = find(member)
        want[member] = min(m for m, _, _ in memberships if find(m) == root)
    df = spark.createDataFrame(memberships, "member INT, g1 INT, g2 INT")
    got = {r.member: r.component_id
           for r in min_label_components(df, "member", ["g1", "g2"]).collect()}
    assert got == want


def test_components_follow_a_long_chain(spark):
    links = 300
    rows = [(m, g) for g in range(links) for m in (g, g + 1)]
    df = spark.createDataFrame(rows, "member INT, g INT")
    labels = min_label_components(df, "member", ["g"]).collect()
    assert len(labels) == links + 1 and {r.component_id for r in labels} == {0}


def test_histogram_rank_equals_window_rank(spark):
    from chequered.operators.relational import rank_within
    rng = random.Random(11)
    rows = [(rng.choice([2020, 2021, None]), i, rng.choice([None, 0.0, 0.5, 4.0, 10.0]),
             rng.randrange(3)) for i in range(300)]
    df = spark.createDataFrame(rows, "season INT, id INT, points DOUBLE, wins INT")
    got = rank_within(df, ["season"], ["points", "wins"])
    window = Window.partitionBy("season").orderBy(F.col("points").desc_nulls_last(),
                                                  F.col("wins").desc_nulls_last())
    want = df.withColumn("rank", F.rank().over(window))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
