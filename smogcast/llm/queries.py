"""Jobs that apply the corpus operators to whole tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import (
    filter_audit, impact_search, langid, mixing, packing, pii, quality_model, quality_rules, sharding, simhash, vector_dedup, warc)

TOKENIZER = "word_bpe_49k.json"
SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The part of the documents that a row belongs to, so that some can be held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by integer inner product, of every vector whose id is divisible by 20."""
    return impact_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


# The same by comparing all pairs.
SIMILAR_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 20
"""


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it passes the quality rules."""
    judged = quality_rules.judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_length", "symbol_ratio", "stop_word_ratio", "duplicate_line_ratio")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, read the archives back and list the captures in order."""
    index = warc.archive_pages(_table(spark, data_dir, "pages"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "offset", "length", "part")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    general = pii.KINDS[:4]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.filter("spans", lambda s: s["kind"].isin(*general)))
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and up to 3 differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 4,096 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(), capacity=4096, end_id=2,
                                    cached_words=1_000_000)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    model = quality_model.fit_quality_model(documents, labels)
    scored = quality_model.score_quality(documents, model, threshold=0.3)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a balanced mix of the sources takes, how often, and in which order."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_order", "mix_weight")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = langid.fit_language_model(documents.where(_fold(4) != 2))
    judged = langid.identify_languages(documents.select("doc_id", "text"), model)
    return judged.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there; the 24 shards hold nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove, repeat and cost in every order, for each source."""
    failures = filter_audit.text_failures(F.col("text"))
    judged = filter_audit.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), failures)
    return filter_audit.audit_filters(judged, [*failures, "E"])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every embedding, by cosines of 0.9 or more, and how many others it links with."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)
