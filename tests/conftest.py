"""Shared fixtures: one local Spark session with a private warehouse and checkpoint folder."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``odd``, ...) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stakelens-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("stakelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if a and a[0] == "f" and b and b[0] == "f" and len(a) == 2 and len(b) == 2:
            x, y = a[1], b[1]
            if x is None or y is None:
                return x is y
            if math.isnan(x) or math.isnan(y):
                return math.isnan(x) and math.isnan(y)
            return math.isclose(x, y, rel_tol=rel, abs_tol=1e-14)
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9) -> None:
    """Compares two row lists as multisets, floats within ``rel`` of their size; 1e-14 covers differences of equal sums."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def key(row):
        # Exact fields first, then floats, so rows pair up by their exact fields.
        def is_float(v):
            return isinstance(v, tuple) and len(v) == 2 and v[0] == "f"
        exact = tuple(repr(v) for v in row if not is_float(v))
        floats = tuple((0, 0.0) if v[1] is None or math.isnan(v[1]) else (1, v[1]) for v in row if is_float(v))
        return exact, floats

    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
