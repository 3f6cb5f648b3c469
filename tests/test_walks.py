"""Walks and chains: every one is found, and only what must be summed or ranked is moved."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from stakelens.operators.lookthrough import direct_and_indirect, holding_walks, look_through, reachability, strongest_chains
from stakelens.operators.skew import SkewPolicy
from stakelens.plans.reports import company_holder_counts, holdings_of

EDGES = "src bigint, dst bigint, ratio double"
TOTALS = "owner bigint, target bigint, ratio double"


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def all_walks(stakes: dict, most: int) -> dict:
    found, level = {}, {(s, d): r for (s, d), r in stakes.items()}
    for _ in range(most):
        found |= level
        level = {(*walk, d): r * q for walk, r in level.items() for (s, d), q in stakes.items() if s == walk[-1]}
    return found


@pytest.mark.parametrize("skew", [SkewPolicy(), SkewPolicy(min_rows=2, buckets=3)])
def test_walks_and_reach_match_brute_force(spark, skew):
    rng = random.Random(7)
    stakes = {(rng.randrange(9), rng.randrange(9)): rng.choice([0.0, 0.2, 0.5, 1.0]) for _ in range(15)}
    edges = spark.createDataFrame([(*k, r) for k, r in stakes.items()], EDGES)
    expected = all_walks(stakes, 4)
    rows = holding_walks(edges, 4, skew=skew).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r.hops == len(r.path) and r.ratio == pytest.approx(expected[r.owner, *r.path])
    reach = defaultdict(list)
    for walk in expected:
        reach[walk[0], walk[-1]].append(len(walk) - 1)
    assert {tuple(r) for r in reachability(edges, 4, skew=skew).collect()} == {(*k, min(v), len(v)) for k, v in reach.items()}


def test_ratios_are_multiplied_from_the_owner_on(spark):
    stakes = [0.1, 0.7, 0.3, 0.9]
    edges = spark.createDataFrame([(i, i + 1, r) for i, r in enumerate(stakes)], EDGES)
    found = {(r.owner, r.hops): r.ratio for r in holding_walks(edges, 4).collect()}
    assert found == {(i, n): math.prod(stakes[i:i + n]) for i in range(4) for n in range(1, 5 - i)}


def test_the_last_walks_stay_where_they_are_found(spark):
    edges = spark.createDataFrame([(1, 2, 0.5), (2, 3, 0.5), (3, 2, 0.5)], EDGES)
    # Each further round adds the same steps: the walks found before are not found again.
    counts = [exchanges(holding_walks(edges, hops)) for hops in (3, 4, 5)]
    assert counts[2] - counts[1] == counts[1] - counts[0]


def test_chains_of_owners_with_one_stake(spark):
    # 1 holds only 2, which is in a loop that gains: its second chain back to 2 is worth more than the stake itself.
    stakes = {(1, 2): 0.5, (2, 3): 2.0, (3, 2): 1.5, (4, 2): 0.5, (4, 3): 0.1}
    found = {(r.owner, r.target, r.rank): (tuple(r.path), r.ratio)
             for r in strongest_chains(spark.createDataFrame([(*k, r) for k, r in stakes.items()], EDGES), 2, 4).collect()}
    expected = defaultdict(list)
    for walk, ratio in all_walks(stakes, 4).items():
        expected[walk[0], walk[-1]].append((-ratio, walk[1:]))
    assert found.keys() == {(*pair, i + 1) for pair, chains in expected.items() for i in range(min(2, len(chains)))}
    for (owner, target, rank), (path, ratio) in found.items():
        worth, best = sorted(expected[owner, target])[rank - 1]
        assert path == best and math.isclose(ratio, -worth)
    assert found[1, 2, 1] == ((2, 3, 2), 1.5)


def test_holder_counts_leave_totals_where_they_were_summed(spark):
    edges = spark.createDataFrame([(1, 10, 0.5), (2, 10, 0.1), (10, 10, 0.2), (10, 11, 0.5), (11, 11, 1.0), (12, 12, 1.0)], EDGES)
    totals = spark.createDataFrame([(1, 10, 0.6), (2, 10, 0.12), (10, 10, 0.2), (1, 11, 0.3), (2, 11, 0.06), (10, 11, 0.6),
                                    (11, 11, 1.0), (12, 12, 1.0)], TOTALS).repartition("owner")
    persons = spark.createDataFrame([(1,), (2,)], "owner bigint").repartition("owner")
    found = company_holder_counts(totals, persons, edges)
    assert {r.target: (r.holders, r.person_holders, r.direct_holders, r.max_ratio) for r in found.collect()} == {
        10: (2, 2, 2, 0.6), 11: (3, 2, 1, 0.6)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(owner" in line and "target" in line]


def test_totals_of_listed_owners_are_not_sorted(spark):
    totals = spark.createDataFrame([(1, 10, 0.6), (2, 10, 0.12), (10, 11, 0.6), (1, 11, 0.3)], TOTALS).repartition("owner")
    found = holdings_of(totals, spark.createDataFrame([(1,), (2,), (2,)], "owner bigint"))
    assert "Sort [" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(1, 10, 0.6), (2, 10, 0.12), (1, 11, 0.3)}


def test_the_total_is_the_sum_of_its_two_parts(spark):
    rng = random.Random(5)
    stakes = {(rng.randrange(12), rng.randrange(12)): rng.random() for _ in range(50)}
    rows = direct_and_indirect(spark.createDataFrame([(*k, r) for k, r in stakes.items()], EDGES), 4).collect()
    assert all(r.total_ratio == r.direct_ratio + r.indirect_ratio for r in rows)
    assert {(r.owner, r.target): r.direct_ratio for r in rows if r.has_direct} == stakes
