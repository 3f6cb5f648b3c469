"""Properties on small random graphs, checked against NumPy matrix powers."""

from __future__ import annotations

import numpy as np
import pytest

from stakelens.operators.lookthrough import (
    circular_holdings,
    holdings_by_hop,
    look_through,
    reachability,
    total_holdings,
)
from stakelens.operators.skew import SkewPolicy
from tests.conftest import assert_same_rows


def random_graph(seed: int, n: int = 9, m: int = 22):
    rng = np.random.default_rng(seed)
    edges = {}
    for _ in range(m):
        s, d = (int(x) for x in rng.integers(0, n, 2))
        edges[(s, d)] = float(rng.integers(0, 17)) / 16.0
    return n, edges


def matrix(n, edges):
    a = np.zeros((n, n))
    for (s, d), r in edges.items():
        a[s, d] = r
    return a


def frame(spark, edges, partitions=3):
    rows = [(s, d, r) for (s, d), r in edges.items()]
    return spark.createDataFrame(rows, "src bigint, dst bigint, ratio double").repartition(partitions)


@pytest.mark.parametrize("seed", range(4))
def test_totals_are_sums_of_matrix_powers(spark, seed):
    n, edges = random_graph(seed)
    a = matrix(n, edges)
    reach = (a > 0) | (a == 0) & (matrix(n, {k: 1.0 for k in edges}) > 0)
    power, total, linked, hit = np.eye(n), np.zeros((n, n)), np.eye(n, dtype=bool), np.zeros((n, n), bool)
    for _ in range(5):
        power = power @ a
        total += power
        linked = (linked.astype(int) @ reach.astype(int)) > 0
        hit |= linked
    got = {(r.owner, r.target): r.ratio for r in total_holdings(frame(spark, edges)).collect()}
    assert set(got) == {(i, j) for i in range(n) for j in range(n) if hit[i, j]}
    for (i, j), v in got.items():
        assert v == pytest.approx(total[i, j], rel=1e-12, abs=1e-15)


@pytest.mark.parametrize("seed", range(3))
def test_look_through_sums_to_totals_and_ignores_partitioning(spark, seed):
    _, edges = random_graph(seed)
    lt = look_through(frame(spark, edges, partitions=1))
    lt_other = look_through(frame(spark, edges, partitions=5))
    assert_same_rows([tuple(r) for r in lt.collect()], [tuple(r) for r in lt_other.collect()], rel=1e-12)
    summed = {}
    for r in lt.collect():
        summed[(r.owner, r.target)] = summed.get((r.owner, r.target), 0.0) + r.ratio
    totals = {(r.owner, r.target): r.ratio for r in total_holdings(frame(spark, edges)).collect()}
    assert set(summed) == set(totals)
    for k, v in totals.items():
        assert summed[k] == pytest.approx(v, rel=1e-12, abs=1e-15)


@pytest.mark.parametrize("seed", range(3))
def test_salting_does_not_change_results(spark, seed):
    _, edges = random_graph(seed)
    plain = [tuple(r) for r in look_through(frame(spark, edges), skew=None).collect()]
    salted = [tuple(r) for r in look_through(frame(spark, edges),
                                             skew=SkewPolicy(min_rows=2, max_keys=3, buckets=4)).collect()]
    assert_same_rows(plain, salted, rel=1e-12)


def test_extra_hops_change_nothing_on_a_shallow_acyclic_graph(spark):
    edges = {(0, 1): .5, (0, 2): .25, (1, 3): .5, (2, 3): .75, (3, 4): .5}
    five = sorted(map(tuple, look_through(frame(spark, edges), 5).collect()))
    eight = sorted(map(tuple, look_through(frame(spark, edges), 8).collect()))
    assert five == eight


@pytest.mark.parametrize("seed", range(3))
def test_by_hop_reachability_and_cycles_agree_with_powers(spark, seed):
    n, edges = random_graph(seed)
    a = matrix(n, edges)
    b = matrix(n, {k: 1.0 for k in edges})
    pa, pb = np.eye(n), np.eye(n)
    expected_hop, walks, first = {}, np.zeros((n, n)), np.full((n, n), 0)
    for k in range(1, 6):
        pa, pb = pa @ a, pb @ b
        for i, j in zip(*np.nonzero(pb)):
            expected_hop[(int(i), int(j), k)] = pa[i, j]
            if first[i, j] == 0:
                first[i, j] = k
        walks += pb
    by_hop = {(r.owner, r.target, r.hops): r.ratio for r in holdings_by_hop(frame(spark, edges)).collect()}
    assert set(by_hop) == set(expected_hop)
    for k, v in by_hop.items():
        assert v == pytest.approx(expected_hop[k], rel=1e-12, abs=1e-15)
    for r in reachability(frame(spark, edges)).collect():
        assert r.walks == walks[r.owner, r.target] and r.min_hops == first[r.owner, r.target]
    cycles = {r.id: (r.self_ratio, r.min_hops) for r in circular_holdings(frame(spark, edges)).collect()}
    assert set(cycles) == {i for i in range(n) if first[i, i] > 0}
    for i, (ratio, hops) in cycles.items():
        assert hops == first[i, i]


def test_day_keyed_plan_equals_separate_days(spark):
    days = {"d1": random_graph(10)[1], "d2": random_graph(11)[1]}
    rows = [(d, s, t, r) for d, edges in days.items() for (s, t), r in edges.items()]
    keyed = spark.createDataFrame(rows, "dt string, src bigint, dst bigint, ratio double")
    together = [tuple(r) for r in look_through(keyed, keys=("dt",)).collect()]
    separate = [(d, *tuple(r)) for d, edges in days.items() for r in look_through(frame(spark, edges)).collect()]
    assert_same_rows(together, separate, rel=1e-12)
    totals = [tuple(r) for r in total_holdings(keyed, keys=("dt",), skew=SkewPolicy(1, 5, 3)).collect()]
    expected = [(d, *tuple(r)) for d, edges in days.items() for r in total_holdings(frame(spark, edges)).collect()]
    assert_same_rows(totals, expected, rel=1e-12)
