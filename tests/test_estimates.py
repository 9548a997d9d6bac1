"""Queries without a single fixed answer, checked against brute force or by their error bounds:
distinct-count estimates, approximate quartiles, connected territories and segments."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesdesk import schemas
from salesdesk.operators.components import connected_groups
from salesdesk.operators.distinct import distinct_per_group
from salesdesk.plans import insights as I


def _exact_distinct(rows, key_idx, value_idx):
    seen = defaultdict(set)
    for r in rows:
        key = tuple(r[i] for i in key_idx)
        seen[key]
        if r[value_idx] is not None:
            seen[key].add(r[value_idx])
    return {k: len(v) for k, v in seen.items()}


@pytest.mark.parametrize("which", ["odd", "small"])
def test_distinct_estimates_within_bounds(spark, odd_dir, small_dir, which):
    folder = odd_dir if which == "odd" else small_dir
    deals = spark.read.parquet(f"{folder}/deals.parquet").collect()
    cols = schemas.DEALS.fieldNames()
    c, comp, prod, caller = cols.index("country"), cols.index("company"), cols.index("product_sold"), cols.index("caller_id")
    for got_df, keys, value in [
        (I.approx_distinct_companies_per_country(spark, folder), [c], comp),
        (I.approx_distinct_callers_per_product(spark, folder), [c, prod], caller),
    ]:
        exact = _exact_distinct(deals, keys, value)
        got = {tuple(r)[:-1]: tuple(r)[-1] for r in got_df.collect()}
        assert set(got) == set(exact)
        for key, n in exact.items():
            if n < 100:
                assert got[key] == n, key
            else:
                assert abs(got[key] - n) <= 0.05 * n, key


def test_distinct_estimate_of_small_large_and_null_groups(spark):
    # Group "big" has 20,000 distinct values, group None has 3 (nulls form a group).
    big = spark.range(40_000).select(F.lit("big").alias("k"), (F.col("id") % 20_000).alias("v"))
    small = spark.createDataFrame([(None, 1), (None, 2), (None, 3), (None, None)], "k string, v long")
    got = {r.k: r.n for r in distinct_per_group(big.unionByName(small), ["k"], "v", "n").collect()}
    assert got[None] == 3
    assert abs(got["big"] - 20_000) <= 0.05 * 20_000


@pytest.mark.parametrize("which", ["odd", "small"])
def test_quartiles_are_amounts_near_the_exact_position(spark, odd_dir, small_dir, which):
    folder = odd_dir if which == "odd" else small_dir
    a = spark.read.parquet(f"{folder}/activity.parquet")
    s = spark.read.parquet(f"{folder}/staff.parquet")
    joined = a.join(s, "id").where("sales_amount IS NOT NULL").select("area", "sales_amount").collect()
    groups = defaultdict(list)
    for area, amount in joined:
        groups[area].append(amount)
    got = {r.area: r for r in I.approx_sales_amount_quartiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for area, values in groups.items():
        values.sort()
        n = len(values)
        assert got[area].n == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            exact_pos = math.ceil(q * n)
            answer = getattr(got[area], name)
            positions = [i + 1 for i, v in enumerate(values) if v == answer]
            assert positions, (area, name)
            distance = 0 if positions[0] <= exact_pos <= positions[-1] else min(abs(p - exact_pos) for p in positions)
            assert distance <= 0.01 * n, (area, name)


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for node, link in pairs:
        parent.setdefault(node, node)
        by_link[link].append(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        for node in nodes:
            out[node] = (min(nodes), len(nodes))
    return out


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    # Callers 1..40 chained through companies c1..c39, plus two loners and a null company.
    pairs = [(i, f"c{i}") for i in range(1, 40)] + [(i + 1, f"c{i}") for i in range(1, 40)]
    pairs += [(100, "solo"), (101, "other"), (102, None)]
    df = spark.createDataFrame(pairs, "caller_id long, company string")
    got = {r.caller_id: (r.group_id, r.group_size) for r in connected_groups(df, "caller_id", "company").collect()}
    want = _brute_components([p for p in pairs if p[1] is not None])
    assert got == want


@pytest.mark.parametrize("which", ["odd", "small"])
def test_caller_company_groups_match_union_find(spark, odd_dir, small_dir, which):
    folder = odd_dir if which == "odd" else small_dir
    deals = spark.read.parquet(f"{folder}/deals.parquet").where("company IS NOT NULL")
    pairs = [(r.caller_id, r.company) for r in deals.select("caller_id", "company").collect()]
    got = {r.caller_id: (r.group_id, r.group_size) for r in I.caller_company_groups(spark, folder).collect()}
    assert got == _brute_components(pairs)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_segments_cover_every_complete_employee_and_separate_them(spark, odd_dir, small_dir, which):
    import numpy as np

    folder = odd_dir if which == "odd" else small_dir
    rows = I.employee_segments(spark, folder).collect()
    assert len({r.id for r in rows}) == len(rows)
    everyone = {r.id for t in ("activity", "staff") for r in spark.read.parquet(f"{folder}/{t}.parquet").select("id").collect()}
    assert {r.id for r in rows} == everyone - {None}
    rows = [r for r in rows if r.segment is not None]
    assert rows and {r.segment for r in rows} <= set(range(4))

    # Every employee with all three features is segmented.
    a = spark.read.parquet(f"{folder}/activity.parquet").groupBy("id").agg(
        F.sum("calls_made").alias("m"), F.sum("calls_successful").alias("s")
    )
    st = spark.read.parquet(f"{folder}/staff.parquet").groupBy("id").agg(F.max("sales_amount").alias("amt"))
    complete = a.join(st, "id").where("m IS NOT NULL AND m <> 0 AND s IS NOT NULL AND amt IS NOT NULL")
    assert {r.id for r in rows} == {r.id for r in complete.collect()}

    # Four segments hold the standardised points much tighter than one cluster would.
    x = np.array([[r.calls_made, r.success_rate, r.sales_amount] for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in rows])
    within = sum(((z[labels == k] - z[labels == k].mean(axis=0)) ** 2).sum() for k in set(labels))
    total = ((z - z.mean(axis=0)) ** 2).sum()
    assert within < 0.6 * total


def test_segments_without_complete_employees(spark):
    from salesdesk import schemas
    from salesdesk.plans import insights

    activity = spark.createDataFrame([(1, "IT", None, None)], schemas.ACTIVITY)
    staff = spark.createDataFrame([], schemas.STAFF)
    assert [tuple(r) for r in insights.segments(activity, staff).collect()] == [(1, None, None, None, None)]
    assert insights.segments(activity.limit(0), staff).count() == 0
