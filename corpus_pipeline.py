"""From raw documents to packed training sequences, as a chain of stages.

Each stage is a function ``(spark, docs, data_dir)`` that returns a DataFrame. It is written as
Parquet and read again as the next stage's documents, so a lost executor never sets the work back
by more than a stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogcast.llm import langid, mixing, packing, pii, simhash
from smogcast.llm.queries import tokenizer_path
from smogcast.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label each document with its recognised language; drop those without a recognisable one."""
    return langid.keep_identified(docs, langid.fit_language_model(docs), min_score=0.3)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_representatives(docs, shingle_words=3, max_bits=3)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return pii.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the sources to balanced weights, and put the documents in mixed order."""
    mixed = mixing.mix_sources(docs, min_entropy=0.95, max_repeats=4.0)
    return mixing.in_mixed_order(mixed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_path(), capacity=4096, end_id=2)


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
