"""From raw documents to token files: the corpus operators in the order in which they build on each other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run``
writes it to a new work table in the cluster's shared folder and reads it back
as the next stage's documents, so a lost executor costs one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booking_analytics.llm.decontamination import without_leaks
from booking_analytics.llm.language import in_known_language
from booking_analytics.llm.mixing import mixed
from booking_analytics.llm.near_duplicates import one_per_group
from booking_analytics.llm.storage import corpus_table, saved
from booking_analytics.llm.token_files import token_file_index


def language_id(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go."""
    return in_known_language(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents into which no benchmark item leaked."""
    return without_leaks(docs, corpus_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated, cut or left out so that the sources reach their target weights."""
    return mixed(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, and what they hold of each document."""
    return token_file_index(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("token_output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace("_", "-"))
    return docs
