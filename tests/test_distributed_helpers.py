"""Distributed helpers against brute-force versions on small data."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import graph, sequences
from shelfwise.streaming.hourly import max_before


def test_bucketed_previous_equals_plain_lag(spark):
    rnd = random.Random(5)
    base = datetime(2026, 1, 1)
    data = [(k, base + timedelta(minutes=rnd.randint(0, 5000)), i, rnd.choice([1, 2, 3, None]))
            for i, k in enumerate(["hot"] * 200 + ["warm"] * 20 + [f"c{j}" for j in range(30)])]
    df = spark.createDataFrame(data, "k string, ts timestamp, rid long, v int")
    order = ["ts", "rid"]
    b, split = sequences.bucketize(df, "k", "ts", rows_per_bucket=7)
    assert split
    assert b.where("k = 'hot'").select("_bucket").distinct().count() > 5
    got = sequences.with_previous(b, "k", order, "v", "prev")
    got = sequences.with_running_count(got.withColumn("f", F.col("v") == 2), "k", order, "f", "run")
    w = Window.partitionBy("k").orderBy("ts", "rid")
    want = df.select("rid", F.lag("v").over(w).alias("prev"),
                     F.sum(F.coalesce((F.col("v") == 2).cast("long"), F.lit(0))).over(w).alias("run"))
    g = sorted((r["rid"], r["prev"], r["run"]) for r in got.collect())
    e = sorted((r["rid"], r["prev"], r["run"]) for r in want.collect())
    assert g == e


def test_history_same_with_and_without_buckets(spark):
    import os
    from shelfwise.operators import maintenance as mt
    from shelfwise.sources import tables
    records = tables.volume_records(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    a = sorted(map(tuple, mt.books_history(records).collect()), key=str)
    b = sorted(map(tuple, mt.books_history(records, rows_per_bucket=2).collect()), key=str)
    assert a == b
    pa = sorted(map(tuple, mt.price_changes(records).collect()), key=str)
    pb = sorted(map(tuple, mt.price_changes(records, rows_per_bucket=2).collect()), key=str)
    assert pa == pb


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40, 70)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    linked = {n for e in edges for n in e if e[0] != e[1]}
    want = _union_find([e for e in edges if e[0] != e[1]], sorted(linked))
    assert got == want


def test_max_before_matches_brute_force(spark):
    rnd = random.Random(9)
    base = datetime(2026, 1, 1)
    rows = [(i, base + timedelta(seconds=rnd.randint(0, 50)), base + timedelta(hours=rnd.randint(0, 100)))
            for i in range(200)]
    df = spark.createDataFrame(rows, "id long, arrived timestamp, fetched timestamp")
    got = {r["id"]: r["m"] for r in max_before(df, "arrived", "fetched", "m").collect()}
    for i, a, _ in rows:
        earlier = [f for _, a2, f in rows if a2 < a]
        assert got[i] == (max(earlier) if earlier else None)


def test_a_giant_component_is_dealt_over_several_tasks(spark, monkeypatch):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key) for key in small}
    tasks = []

    def counted(rows, totals, *keys):
        joined = join(rows, totals, *keys)
        per_task = joined.groupBy(F.spark_partition_id()).count().collect()
        tasks.append(sum(row["count"] > 1000 for row in per_task))
        return joined

    join = graph.join_totals
    monkeypatch.setattr(graph, "join_totals", counted)
    # One centre with 200,000 neighbours, and a chain that takes more than one round.
    edges = spark.range(1, 200_001).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst")) \
        .union(spark.range(300_000, 300_050).selectExpr("id", "id + 1")).repartition(16)
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        sizes = graph.connected_components(edges).groupBy("component").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, sizes)) == [(0, 200_001), (300_000, 51)]
    assert tasks and max(tasks) > 2
