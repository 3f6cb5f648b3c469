"""Control, groups, rings and the reach of changed stakes against brute force on random graphs."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from stakelens.operators.components import corporate_groups, ownership_rings
from stakelens.operators.lookthrough import look_through, strongest_chains
from stakelens.plans.reports import related_companies

EDGES = "src bigint, dst bigint, ratio double"
DAILY = "dt string, " + EDGES


def random_stakes(rng, ids, n):
    ratios = [0.0, -0.3, float("nan"), 0.1, 0.2, 0.26, 0.3, 0.5, 0.51, 0.7, 1.0]
    return {(rng.randrange(ids), rng.randrange(ids)): rng.choice(ratios) for _ in range(n)}


def controlled(stakes):
    worth = {k: r if r > 0 else 0.0 for k, r in stakes.items()}
    ids = {i for k in stakes for i in k}
    found = {}
    for p in ids:
        own = set()
        while True:
            joint = {x: sum(worth.get((h, x), 0.0) for h in own | {p} if h != x) for x in ids - {p}}
            more = {x for x, s in joint.items() if s > 0.5 + 1e-9}
            if more <= own:
                break
            own |= more
        found |= {(p, x): joint[x] for x in own}
    under = {x for _, x in found}
    return {(p, x): (pytest.approx(s), p not in under) for (p, x), s in found.items()}


def reachable(edges):
    """Per id, the ids that it reaches by one edge or more."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
    found = {}
    for start in {i for e in edges for i in e}:
        seen, todo = set(), [start]
        while todo:
            for b in near[todo.pop()] - seen:
                seen.add(b)
                todo.append(b)
        found[start] = seen
    return found


def test_groups_and_rings_match_brute_force(spark):
    rng = random.Random(2)
    for stakes in (random_stakes(rng, 60, 70), random_stakes(rng, 12, 30), {(1, 1): 0.9, (2, 3): 0.4}):
        ids = {i for k in stakes for i in k}
        majorities = [k for k, r in stakes.items() if r >= 0.5]
        reach = reachable(majorities + [(b, a) for a, b in majorities])
        groups = {i: frozenset(reach.get(i, set()) | {i}) for i in ids}
        edges = spark.createDataFrame([(*k, r) for k, r in stakes.items()], EDGES).repartition(3)
        assert {r.company: (r.group_id, r.members) for r in corporate_groups(edges).collect()} == {
            i: (min(g), len(g)) for i, g in groups.items()}

        positive = {k: r for k, r in stakes.items() if r > 0}
        reach = reachable(positive)
        rings = {i: {j for j in own if i in reach[j]} for i, own in reach.items() if i in own}
        expected = {i: (min(g), len(g), pytest.approx(sum(positive.get((h, i), 0.0) for h in g))) for i, g in rings.items() if len(g) > 1}
        assert {r.company: (r.ring_id, r.members, r.inside_ratio) for r in ownership_rings(edges).collect()} == expected


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from stakelens.operators import components
    rounds = []
    monkeypatch.setattr(components, "written", lambda df, write=components.written: rounds.append(1) or write(df))
    ids = random.Random(3).sample(range(5000), 1000)
    chain = spark.createDataFrame([(a, b, 0.6) for a, b in zip(ids, ids[1:])], EDGES)
    assert {(r.group_id, r.members) for r in corporate_groups(chain).collect()} == {(min(ids), 1000)}
    assert len(rounds) < 30


def walks(edges, most):
    """Every walk of up to ``most`` edges."""
    found, level = [], [[e] for e in edges]
    for _ in range(most):
        found += level
        level = [w + [e] for w in level for e in edges if w[-1][1] == e[0]]
    return found


@pytest.mark.parametrize("seed", range(2))
def test_strongest_chains_are_the_first_of_all_walks(spark, seed):
    rng = random.Random(seed)
    stakes = {k: rng.choice([0.1, 0.3, 0.5, 0.9, 1.5]) for k in random_stakes(rng, 8, 16)}
    products = defaultdict(dict)
    for walk in walks(list(stakes), 5):
        products[walk[0][0], walk[-1][1]][tuple(b for _, b in walk)] = math.prod(stakes[e] for e in walk)
    found = defaultdict(dict)
    for r in strongest_chains(spark.createDataFrame([(*k, r) for k, r in stakes.items()], EDGES)).collect():
        assert r.ratio == pytest.approx(products[r.owner, r.target][tuple(r.path)])
        found[r.owner, r.target][r.rank] = (tuple(r.path), r.ratio)
    assert found.keys() == products.keys()
    for pair, ranked in found.items():
        best = sorted(products[pair].values(), reverse=True)[:3]
        assert [ranked[i + 1][1] for i in range(len(ranked))] == pytest.approx(best) and len({p for p, _ in ranked.values()}) == len(best)


def test_related_companies(spark):
    totals = [(1, 10, 0.25), (1, 11, 0.25 - 5e-10), (1, 12, 0.2), (2, 10, 0.9), (2, 11, 0.9), (10, 10, 1.0), (10, 11, 0.5),
              (3, 12, float("nan")), (3, 10, 0.5), (4, 11, 0.3), (4, 13, 0.3), (4, 14, 0.3)]
    found = related_companies(spark.createDataFrame(totals, "owner bigint, target bigint, ratio double"))
    assert {tuple(r) for r in found.collect()} == {(10, 11, 2), (11, 13, 1), (11, 14, 1), (13, 14, 1)}
