"""Hand-worked ownership graphs and ratio, day and time cases."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from stakelens.functions.ratio import parse_ratio, ratio_text_is_malformed
from stakelens.operators.edges import graph_vertices, parse_edges, resolve_parallel_edges
from stakelens.operators.lookthrough import look_through, total_holdings

RAW = "srcid bigint, dstid bigint, stock_ratio string"


CASES = {
    "chain cut at five hops": (
        [(1, 2, .5), (2, 3, .5), (3, 4, .5), (4, 5, .5), (5, 6, .5), (6, 7, .5)],
        {1: {2: {2: .5, 3: .25, 4: .125, 5: .0625, 6: .03125}},
         2: {3: {3: .5, 4: .25, 5: .125, 6: .0625, 7: .03125}},
         3: {4: {4: .5, 5: .25, 6: .125, 7: .0625}}, 4: {5: {5: .5, 6: .25, 7: .125}},
         5: {6: {6: .5, 7: .25}}, 6: {7: {7: .5}}, 7: {}}),
    "diamond": (
        [(1, 2, .5), (1, 3, .25), (2, 4, .5), (3, 4, .5), (1, 4, .125)],
        {1: {2: {2: .5, 4: .25}, 3: {3: .25, 4: .125}, 4: {4: .125}}, 2: {4: {4: .5}},
         3: {4: {4: .5}}, 4: {}}),
    "cross-holding": (
        [(1, 2, .5), (2, 1, .25)],
        {1: {2: {2: .5703125, 1: .140625}}, 2: {1: {1: .28515625, 2: .140625}}}),
    "self-loop": ([(1, 1, .5)], {1: {1: {1: .96875}}}),
    "null ratio": ([(1, 2, None), (2, 3, .5)], {1: {2: {2: 0.0, 3: 0.0}}, 2: {3: {3: .5}}, 3: {}}),
    "parallel edges keep the largest": (
        [(1, 2, .25), (1, 2, .5), (2, 3, .5)], {1: {2: {2: .5, 3: .25}}, 2: {3: {3: .5}}, 3: {}}),
    "null id is vertex 0": ([(None, 2, .5)], {0: {2: {2: .5}}, 2: {}}),
}


def test_null_id_can_be_refused(spark):
    raw = spark.createDataFrame([(None, 2, "0.5")], RAW)
    with pytest.raises(PySparkException):
        parse_edges(raw, null_ids="error").collect()


def test_empty_edges_give_empty_result(spark):
    e = resolve_parallel_edges(parse_edges(spark.createDataFrame([], RAW)))
    assert look_through(e).collect() == []
    assert total_holdings(e).collect() == []


RATIO_TEXT = [("0.5", 0.5), (" 0.5 ", 0.5), ("5.100E-01", 0.51), ("1e-2", 0.01), ("-0.5", -0.5),
              ("35", 35.0), (".25", 0.25), ("+.5", 0.5), ("5.", 5.0), ("\t0.25\n", 0.25),
              ("0.33310000000000000719", 0.3331), (None, 0.0), ("0.5d", 0.5), ("-.5F", -0.5), ("1e1D", 10.0), ("5.f", 5.0),
              ("0x1.8p-1", 0.75), ("-0X.8P0f", -0.5), ("0xAp1", 20.0), ("\x00\x1f0.5\x07", 0.5),
              ("Infinity", float("inf")), (" -Infinity\n", float("-inf"))]
BAD_TEXT = ["", "  ", "12%", "0,25", "1/3", "N/A", "null", "0.5.1", "--", "０.５", "nan", "inf", "NaNd",
            "Infinityf", "0x1.8", "0.5dd", "0.5l", "\u00a00.5", "\u30000.5", "0.5\u0085", "."]


def test_ratio_text_values(spark):
    df = spark.createDataFrame([(t,) for t, _ in RATIO_TEXT], "t string")
    got = [r[0] for r in df.select(parse_ratio("t")).collect()]
    assert got == pytest.approx([v for _, v in RATIO_TEXT], rel=1e-15)


def test_nan_text_is_a_number(spark):
    df = spark.createDataFrame([("NaN",)], "t string")
    assert str(df.select(parse_ratio("t")).first()[0]) == "nan"


@pytest.mark.parametrize("text", BAD_TEXT)
def test_malformed_ratio_text_fails_the_query(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(ratio_text_is_malformed("t")).first()[0] is True
    assert df.select(parse_ratio("t", on_malformed="null")).first()[0] is None
    with pytest.raises(PySparkException):
        df.select(parse_ratio("t")).collect()


DAY_CASES = [("20240228", 1, "20240229"), ("20240301", -1, "20240229"), ("20230301", -1, "20230228"),
             ("20231231", 1, "20240101"), ("20240101", -30, "20231202"), ("20261201", -1, "20261130"),
             ("20261205", -30, "20261105"), ("20261205", 7, "20261212")]
