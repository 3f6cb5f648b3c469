"""Ownership reports on small hand-worked figures."""

from __future__ import annotations

from stakelens.operators.history import changes_between_days
from stakelens.operators.lookthrough import total_holdings
from stakelens.plans.reports import related_companies, top_holders

TOTALS = "owner bigint, target bigint, ratio double"


def test_ties_at_the_last_rank_go_to_the_smaller_owner(spark):
    larger = [(100 + i, 1, 0.9 - i / 100) for i in range(9)]
    for stake in (0.123456789055, 0.1, 1e-7, 3.3e-9):  # the two holders of this stake differ in its last bits
        totals = spark.createDataFrame([*((o, t, r * 10) for o, t, r in larger), (500, 1, stake), (5, 1, stake * (1 - 3e-14)),
                                        (1, 1, 99.0)], TOTALS)
        found = {r.rank: r.owner for r in top_holders(totals, 10).collect()}
        assert found == {**{i + 1: 100 + i for i in range(9)}, 10: 5}


def test_order_of_nan_infinite_zero_and_negative_stakes(spark):
    stakes = [float("nan"), float("inf"), 2.0, 1e-300, 0.0, -1e-300, -2.0]
    totals = spark.createDataFrame([(10 - i, 1, r) for i, r in enumerate(stakes)], TOTALS).repartition(3)
    for k in range(1, 8):
        assert [r.owner for r in top_holders(totals, k).orderBy("rank").collect()] == [10 - i for i in range(k)]


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_top_holders_ship_each_stake_once(spark):
    # 3 ties with the second largest stake, although a step of the coarse rank lies between them.
    totals = spark.createDataFrame([(9, 1, 0.5), (8, 1, 0.2), (3, 1, 0.2 * (1 - 5e-13)), (1, 1, 0.1), (2, 1, 0.19)], TOTALS).repartition(3)
    assert [r.owner for r in top_holders(totals, 2).orderBy("rank").collect()] == [9, 3]
    assert exchanges(top_holders(totals)) == 1


def test_related_companies_use_the_totals_once(spark):
    totals = spark.createDataFrame([(1, 10, 0.5), (1, 11, 0.5), (1, 12, 0.5)], TOTALS).repartition("owner")
    found = related_companies(totals)
    # One exchange deals out the totals by owner, the other sums the pairs.
    assert exchanges(found) == 2 and found.count() == 3


def test_totals_of_two_days_are_compared_where_they_were_summed(spark):
    edges = spark.createDataFrame([(d, 1, 2, r) for d, r in (("a", 0.5), ("b", 0.6))] + [(d, 2, 3, 0.5) for d in "ab"],
                                  "dt string, src bigint, dst bigint, ratio double")
    totals = total_holdings(edges, keys=("dt",))
    found = changes_between_days(totals, ["owner", "target"], "a", "b", rel_tol=1e-9)
    assert exchanges(found) == exchanges(totals)
    assert {(r.owner, r.target, r.change) for r in found.collect()} == {(1, 2, "changed"), (1, 3, "changed")}
