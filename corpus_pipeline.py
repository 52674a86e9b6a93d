"""A training corpus from raw documents: filtered, deduplicated, mixed by source and encoded.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, all their columns included; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import exact_dedup, jaccard_join, jobs, mixing, quality_rules, sentencepiece_bpe
from reelhouse.session import materialise


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are short, repetitive or unlike their language; null and empty texts go too."""
    return quality_rules.keep_good(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one row per text: that of the greatest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group whose runs of five words overlap by 80 % or more: that of the least id."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their shares; rows that are taken twice occur twice."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each whole text's token ids as ``ids``."""
    # Two tasks and their words fit beside an executor's heap.
    return sentencepiece_bpe.encode(docs, jobs.tokenizer_model(), most_remembered=1 << 26)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read by the next."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
