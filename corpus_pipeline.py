"""Preparing a corpus for training: five stages over a table of documents.

Each stage takes the documents that the one before it kept. ``run`` applies all
of them and writes every stage's result to the shared folder before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.contamination import find_benchmark
from stakelens.llm.language import UNDETERMINED, held_out, identify_languages, labelled_pieces, train
from stakelens.llm.mixing import mix_sources
from stakelens.llm.sharding import text_shards
from stakelens.llm.similar import similar_documents
from stakelens.llm.storage import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: those without a letter, or without a text."""
    model = train(labelled_pieces(docs.where(~held_out("doc_id")), "doc_id", "text", "lang", 600))
    found = identify_languages(docs, model, result="__language")
    return found.where(F.col("__language.language") != UNDETERMINED).drop("__language")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest id; ids may repeat or be null."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("__row", key)
    groups = saved(similar_documents(rows.select("__row", "text"), "__row"))
    spare = groups.where("component_id <> __row").select("__row").distinct()
    repeated = groups.where("n_shingles > 0").groupBy("__row").agg(F.count("*").alias("n")).where("n > 1").select("__row")
    rows = rows.join(spare, "__row", "left_anti")
    # Only rows that repeat an id and its text are dealt out by key.
    once = rows.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return rows.join(repeated, "__row", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), result="__benchmark")
    return found.where(F.col("__benchmark.n_hit") == 0).drop("__benchmark")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target shares."""
    mixed = mix_sources(docs, result="__mix")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies"))).alias("__copy")
    return mixed.select(*docs.columns, copies).drop("__copy")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives each row its shard and its slot there, equal texts together."""
    return text_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark_texts),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to a folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
