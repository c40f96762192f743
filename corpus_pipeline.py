"""Turn raw documents into training shards, stage by stage.

Each stage is a function of (spark, docs, tables) and works on all documents
that the one before it kept.  Its result is written and read again before the
next stage begins, so a lost machine costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from cabwise.llm.text import read_table, written


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_leaked_documents(docs, read_table(spark, tables, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_target_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, one after another, over the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
