"""From raw documents to packed token sequences, ready for training.

Each stage takes what the one before it kept, read back from Parquet, and returns the rows
that it keeps with all their columns; the last one returns packed pieces with their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relframe.llm.bin_completion import pack_documents
from relframe.llm.files import written
from relframe.llm.language_cnn import keep_known
from relframe.llm.ngram_join import keep_one_of_each
from relframe.llm.quality_rules import keep_good
from relframe.llm.streaming_dedup import drop_copies
from relframe.llm.tokens import default_tokenizer
from relframe.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts in one of the languages that the documents are labelled with."""
    return keep_known(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that are neither too short, nor repetitive, nor far from their source's usual."""
    return keep_good(docs)


def no_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return keep_one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, with each piece's sequence and offset."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
