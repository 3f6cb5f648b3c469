"""Readers for the two daily shareholding tables.

Both tables hold full daily snapshots with columns ``srcid``, ``dstid``,
``stock_ratio``, ``gmt_modified`` and the snapshot day ``dt``. A source can be
given as a catalog table name, a parquet path, or an existing DataFrame; the
day filter is a plain equality on ``dt`` so that Catalyst turns it into a
partition filter (partitioned tables) or a pushed parquet filter.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERSON = "person"
COMPANY = "company"
KINDS = (PERSON, COMPANY)

RAW_COLUMNS = ("srcid", "dstid", "stock_ratio")
ALL_COLUMNS = ("srcid", "dstid", "stock_ratio", "gmt_modified", "dt")


def holdings_path(source_dir: str, kind: str) -> str:
    """Location of one holdings table inside a folder of parquet tables."""
    if kind not in KINDS:
        raise ValueError(f"unknown holdings kind {kind!r}")
    return os.path.join(source_dir, f"{kind}_holdings.parquet")


def load_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """A DataFrame for a catalog table name, a parquet path, or a DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def read_holdings(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """All days of one holdings table from a folder of parquet tables.

    Files replaced since an earlier read in this session are read afresh, also
    where that read was kept in memory.
    """
    path = holdings_path(source_dir, kind)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def read_both(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(person_holdings, company_holdings) from a folder of parquet tables."""
    return read_holdings(spark, source_dir, PERSON), read_holdings(spark, source_dir, COMPANY)


def on_day(day: str) -> Column:
    """Predicate selecting one snapshot; the day is compared as text, never evaluated."""
    if not isinstance(day, str):
        raise TypeError("day must be text such as '20261205'")
    return F.col("dt") == F.lit(day)


def scan_edges(holdings: DataFrame, day: str) -> DataFrame:
    """One day's raw stake rows: ``srcid, dstid, stock_ratio``, values untouched.

    Repeated rows are kept. Only the three columns are read, so the scan
    prunes ``gmt_modified`` and filters ``dt`` at the source.
    """
    return holdings.where(on_day(day)).select(*RAW_COLUMNS)


def tagged(holdings: DataFrame, kind: str) -> DataFrame:
    """Every row with a ``kind`` column naming its source table."""
    return holdings.select(F.lit(kind).alias("kind"), *ALL_COLUMNS)


def tagged_union(person: DataFrame, company: DataFrame) -> DataFrame:
    """Rows of both tables, each tagged with its kind, repeats kept."""
    return tagged(person, PERSON).unionByName(tagged(company, COMPANY))


def latest_day(person: DataFrame, company: DataFrame) -> str | None:
    """The most recent snapshot day present in either table; None if there is none.

    A single aggregate over the ``dt`` column; on tables partitioned by day it
    reads only partition values.
    """
    row = (person.select("dt").unionByName(company.select("dt"))
           .agg(F.max("dt").alias("dt")).first())
    return row["dt"]
