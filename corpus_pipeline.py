"""Prepares a corpus of documents for training: from raw texts to subword ids.

Each stage takes (spark, documents, tables_dir) and returns the documents it keeps; the last
one returns their ids. ``run`` writes what a stage returns as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorframe.sources.tables import read_table
from llm.components import stored, temporary_tables
from llm.decontamination import find_benchmark_passages
from llm.near_duplicates import drop_near_duplicates
from llm.personal_data import find_personal_data
from llm.quality_rules import apply_rules
from llm.subwords import encode_texts

#: Benchmark words in a row from which a document counts as leaked.
LEAKED_WORDS = 10


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop poor documents, and lines that many documents of a source share."""
    return apply_rules(documents)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with LEAKED_WORDS words in a row from the ``benchmark`` table.

    Items may be as short as "yes", which says nothing about the documents that contain it.
    """
    found = find_benchmark_passages(documents, read_table(spark, tables_dir, "benchmark"))
    leaked = F.exists("hits", lambda hit: hit["end"] - hit["start"] >= LEAKED_WORDS)
    return found.where(~leaked).select(*documents.columns)


def redact_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return find_personal_data(documents).withColumns({
        "text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}).select(*documents.columns)


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Turn each text into subword ids."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(documents, model_file).drop("text", "n_chars")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("subword_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of a folder of tables.

    A stage's result is deleted once the next one's is written, so only the last one stays.
    """
    documents, before = read_table(spark, tables_dir, "documents"), []
    for name, stage in STAGES:
        with temporary_tables(spark, before) as made:
            documents = stored(stage(spark, documents, tables_dir), name)
            before = [made.pop()]
    return documents
