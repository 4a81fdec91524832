"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that stay, with the columns of ``documents``; the last one returns the packed
token pieces.  ``run`` writes every stage's result to the shared folder before
the next one reads it, so a lost executor costs one stage at most.

Rows that repeat a document together with its id count as that one document:
they stay or go together, and are changed alike.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.decontamination import find_benchmark_items
from partymerge.llm.language import UNKNOWN, identify_language, train_language_model
from partymerge.llm.packing import pack_documents
from partymerge.llm.samples import held_out
from partymerge.llm.simhash import near_duplicate_groups
from partymerge.llm.substring_dedup import remove_repeats
from partymerge.sources.storage import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Language predictions below this probability are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; unreadable and doubtful texts go."""
    found = identify_language(docs, train_language_model(docs.where(~held_out())), COLUMNS[2:])
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without a word go."""
    cut = remove_repeats(docs, keep=COLUMNS[2:])
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .select("doc_id", "text", "lang", "source", changed.alias("n_chars")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
