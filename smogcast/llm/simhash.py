"""Near-duplicate documents: SimHash fingerprints linked through Golay-code fuzzy keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import limit_text_batches
from smogcast.llm.components import connected_components, least_reachable
from smogcast.llm.golay import MAX_DISTANCE, fuzzy_keys
from smogcast.session import materialize

HASH_SEED = 42
# Buckets of more distinct fingerprints than this are split over several tasks.
BUCKET_ROWS = 20_000
SMALL_BUCKET = 32
SHINGLES_AT_ONCE = 1 << 16  # whose bits are counted together


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if more than half of its shingles' hashes set it.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    shorter than a shingle is hashed as a whole; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes, ones = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, dtype=np.uint64, count=min(SHINGLES_AT_ONCE, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * ones > count
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, fp)`` of every document; the fingerprint's 64 bits are stored in a signed long."""
    limit_text_batches(documents.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return documents.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"))


def _emit_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fp = batch["fp"].to_numpy()
        rows, keys = fuzzy_keys(fp.view(np.uint64))
        yield pd.DataFrame({"bucket": keys, "fp": fp[rows], "node": batch["node"].to_numpy()[rows]})


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    # Of a signed number, NumPy would count the bits of its absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _small_links(bucket: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning star of each linked set within small buckets: positions and their roots."""
    found = []
    left = np.arange(len(fp))
    for shift in range(1, SMALL_BUCKET):
        left = left[left + shift < len(fp)]
        left = left[bucket[left] == bucket[left + shift]]
        if not len(left):
            break
        found.append((left[_close(fp[left], fp[left + shift], max_bits)], shift))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a = np.concatenate([x for x, _ in found])
    roots = least_reachable(len(fp), a, np.concatenate([x + s for x, s in found]))
    moved = np.flatnonzero(roots != np.arange(len(fp)))
    return moved, roots[moved]


def _large_links(fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for one large bucket, searched breadth first so that no list of pairs arises."""
    rest, members, roots = np.arange(len(fp)), [], []
    while len(rest):
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = _close(fp[rest], fp[frontier.pop()], max_bits)
            if near.any():
                reached = rest[near]
                rest = rest[~near]
                frontier.extend(reached)
                members.append(reached)
                roots.append(np.full(len(reached), root))
    if not members:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(members), np.concatenate(roots)


def _link_buckets(batches: Iterator[pd.DataFrame], max_bits: int, limit: int | None) -> Iterator[pd.DataFrame]:
    """Links within buckets that arrive in order, as rows ``(a, b)``.

    A bucket that exceeds ``limit`` rows is handed back as rows ``(bucket, fp, node)``, to be split.
    """
    def large(part: pd.DataFrame) -> pd.DataFrame:
        node = part["node"].to_numpy()
        moved, roots = _large_links(part["fp"].to_numpy(), max_bits)
        return pd.DataFrame({"a": node[moved], "b": node[roots]})

    def links(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        bucket = part["bucket"].to_numpy()
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        small = part[np.repeat(sizes <= SMALL_BUCKET, sizes)]
        node = small["node"].to_numpy()
        moved, roots = _small_links(small["bucket"].to_numpy(), small["fp"].to_numpy(), max_bits)
        yield pd.DataFrame({"a": node[moved], "b": node[roots]})
        for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            yield large(part.iloc[start:start + size])

    columns = ["a", "b", "bucket", "fp", "node"]
    kept, over = None, None
    for batch in batches:
        if over is not None:
            same = batch["bucket"] == over
            yield batch[same].reindex(columns=columns).astype("Int64")
            batch = batch[~same]
        if not len(batch):
            continue
        over = None
        batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        last = batch["bucket"] == batch["bucket"].iloc[-1]
        if not last.all():
            for found in links(batch[~last]):
                yield found.reindex(columns=columns).astype("Int64")
        kept = batch[last]
        if limit is not None and len(kept) > limit:
            over = kept["bucket"].iloc[-1]
            yield kept.reindex(columns=columns).astype("Int64")
            kept = None
    if kept is not None:
        for found in links(kept):
            yield found.reindex(columns=columns).astype("Int64")


def _in_buckets(rows: DataFrame, max_bits: int, limit: int | None) -> DataFrame:
    dealt = rows.repartition("bucket").sortWithinPartitions("bucket", "fp")
    return dealt.mapInPandas(lambda it: _link_buckets(it, max_bits, limit),
                             "a long, b long, bucket long, fp long, node long")


def fingerprint_links(nodes: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``(fp, node)`` at most ``max_bits`` apart.

    Every pair within that distance ends up connected, directly or through others; a bucket
    yields fewer links than it has members. Buckets beyond ``bucket_rows`` are cut into blocks,
    and each two blocks meet in a task of their own.
    """
    if not 0 <= max_bits <= MAX_DISTANCE:
        raise ValueError(f"max_bits must lie between 0 and {MAX_DISTANCE}")
    keyed = nodes.mapInPandas(_emit_keys, "bucket long, fp long, node long")
    found = materialize(_in_buckets(keyed, max_bits, bucket_rows), "fingerprint-links")
    links = found.where("a is not null").select("a", "b")
    large = found.where("bucket is not null").select("bucket", "fp", "node")
    if large.isEmpty():
        return links
    blocks = large.groupBy("bucket").agg(F.ceil(F.count("*") / bucket_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = (large.join(blocks, "bucket").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                   "fp", "node"))
    return links.union(_in_buckets(met, max_bits, None).select("a", "b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, chains included.

    Returns ``(id_col, fingerprint, component_id)`` per input row: 16 hexadecimal digits, and the
    least id reachable. Copies share a fingerprint and are linked once, however many there are.
    Null and empty texts have fingerprint 0 and are linked like any other. A row with a null id
    gets the component of its fingerprint, or null if no row there has an id. Other columns are
    ignored; an empty table gives an empty result.
    """
    hashed = materialize(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    nodes = materialize(hashed.where("id is not null").groupBy("fp").agg(F.min("id").alias("node")), "nodes")
    components = connected_components(fingerprint_links(nodes, max_bits, bucket_rows))
    labels = nodes.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return hashed.join(labels, "fp", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def keep_representatives(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each near-duplicate group: that with the least id.

    Repeated rows of one id count as copies. Rows without an id can't be told apart and stay.
    """
    groups = near_duplicates(documents, shingle_words, max_bits, id_col, text_col)
    chosen = groups.where(F.col(id_col) == F.col("component_id")).select(id_col)
    kept = documents.join(chosen, id_col, "left_semi").dropDuplicates([id_col])
    return kept.select(documents.columns).union(documents.where(F.col(id_col).isNull()))
