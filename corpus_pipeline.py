"""Prepare a document corpus for language-model training, in stages that are each stored.

Documents in no known language go, then all but one of each group of
near-duplicates, then those that repeat benchmark passages. The sources left
are mixed by weight, and the mix is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearspark.llm import decontamination, jobs, language, mixing, near_duplicates
from wearspark.llm.scratch import saved
from wearspark.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    return language.keep_recognised(docs, language.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents of which benchmark passages make up less than 5%."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids, and return where each document lies and its checksum."""
    return jobs.store_tokens(docs)


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each),
    ("benchmark", no_benchmarks),
    ("mixture", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each starts from the stored result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
