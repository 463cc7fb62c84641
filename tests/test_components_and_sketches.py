"""Iterative and approximate jobs checked against brute force."""

import math

import pandas as pd
from pyspark.sql import functions as F

import helpers
from ticketscope import jobs
from ticketscope.operators.components import connected_components, key_links
from ticketscope.plans import quality


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key in by_key:
            a, b = find(node), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    return {n: find(n) for n in parent}


def test_components_on_a_long_chain(spark):
    # a chain 0-1-2-...-40 linked through alternating keys, plus an isolated node
    edges = [(i, f"k{i}") for i in range(41)] + [(i + 1, f"k{i}") for i in range(40)] + [(99, "solo")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node long, key string")).collect()}
    assert got == {n: (99 if n == 99 else 0) for n, _ in edges}


def test_components_with_a_key_that_a_third_of_the_nodes_share(spark):
    # 0, 3, 6, ... share one key; the others share theirs with their neighbours
    edges = [(i, "busy" if i % 3 == 0 else f"k{i // 6}") for i in range(3000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node long, key string")).collect()}
    assert got == union_find(edges)


def test_identity_clusters_match_union_find(spark):
    source_dir = helpers.data_dir("odd")
    got = {r.ticket_id: (r.identity_id, r.identity_size) for r in jobs.requester_identity_clusters(spark, source_dir).collect()}
    staged = jobs.stage_tickets(spark, source_dir).toPandas()
    domains = [r.domain for r in jobs.model(spark, source_dir).sources.table("staff_domains").collect()]
    edges = []
    for r in staged.itertuples():
        email = r.requester_email
        staff = email is not None and any(email.endswith("@" + d) for d in domains)
        edges.append((r.ticket_id, f"t:{r.ticket_id}"))
        if email is not None:
            edges.append((r.ticket_id, "e:" + email))
        if r.requester_name_norm is not None and not staff:
            edges.append((r.ticket_id, "n:" + r.requester_name_norm))
    comp = union_find(edges)
    sizes = pd.Series(list(comp.values())).value_counts().to_dict()
    want = {t: (c, sizes[c]) for t, c in comp.items()}
    assert got == want


def test_distinct_requesters_within_five_percent(spark):
    source_dir = helpers.data_dir("sf0.01")
    got = {r.month: (r.row_count, r.requesters) for r in jobs.distinct_requesters_by_month(spark, source_dir).collect()}
    exact = jobs.stage_tickets(spark, source_dir).groupBy(
        F.trunc(F.to_date("created_at"), "month").cast("timestamp_ntz").alias("m")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("requester_email").alias("d"))
    for r in exact.collect():
        rows, est = got[r.m]
        assert rows == r.n
        assert abs(est - r.d) <= 0.05 * r.d


def test_resolution_quantiles_rank_error(spark):
    source_dir = helpers.data_dir("sf0.01")
    got = {r.partner_id: r for r in jobs.resolution_time_quantiles(spark, source_dir).collect()}
    one = jobs.resolve_requesters_one_per_ticket(spark, source_dir)
    pdf = one.where(F.col("resolution_hours").isNotNull()).select("partner_id", "resolution_hours").toPandas()
    for pid, grp in pdf.groupby("partner_id", dropna=False):
        key = None if (isinstance(pid, float) and math.isnan(pid)) else pid
        values = sorted(grp["resolution_hours"].tolist())
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of the group"
            assert min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_requesters_exact(spark):
    source_dir = helpers.data_dir("sf0.01")
    got = {r.requester_email: r.est_rows for r in jobs.heavy_requesters(spark, source_dir).collect()}
    staged = jobs.stage_tickets(spark, source_dir).toPandas()
    counts = staged["requester_email"].value_counts()
    total = len(staged)
    assert got == {e: int(c) for e, c in counts.items() if c >= 0.001 * total}


def test_column_profile_by_hand(spark):
    rows = [(1, "a"), (1, " A"), (2, None), (None, "a")]
    table = spark.createDataFrame(rows, "number long, word string")
    found = quality.column_profile({"some": table, "none": table.limit(0)})
    # one short row for each value: the columns are never expanded to rows as wide as the table
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [
        ("none", "number", 0, 0, None, 0, None), ("none", "word", 0, 0, None, 0, 0),
        ("some", "number", 4, 1, 0.25, 2, None), ("some", "word", 4, 1, 0.25, 2, 1),
    ]


def test_keys_are_replaced_by_their_smallest_node(spark):
    edges = [(1, "a"), (5, "a"), (5, "b"), (7, "b"), (5, "only here")]
    got = sorted(tuple(r) for r in key_links(spark.createDataFrame(edges, "n long, k string")).collect())
    assert got == [(1, 1), (5, 1), (5, 5), (7, 5)]
