"""Spelling variants of a corpus's words, found by permuterm rotations.

A word is marked with a terminator and rotated to start at each of its characters. When a rotation ends
in the character that an edit changes, everything before that character is a prefix which both spellings
share. So words with one replaced character have rotations that differ in the last place only, and a word
that lacks the character has a rotation that is the prefix itself. In sorted order such rotations lie side
by side, and a scan over them finds all words one edit apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import limit_text_batches
from smogcast.session import materialize

LETTERS = "a-zÀ-ÿ"  # after A to Z are put in lower case
END = "\0"
SPELT_OUT = 64  # longer rotations are replaced by fingerprints, or they would need the square of their length
PRIMES = (2147483647, 2147483629, 2147483587)
BASE = 1_234_577
WORDS_HELD = 500_000
ROTATIONS_HELD = 100_000
SLICE = 1 << 20


def words_of(text: str, letters: re.Pattern) -> Iterator[list[str]]:
    """The runs of letters of a text in lower case, a slice of the text at a time."""
    text = text.encode().lower().decode()  # of bytes, only A to Z have a lower case
    start = 0
    while start < len(text):
        end = start + SLICE
        if run := letters.match(text, end):  # don't cut a run
            end = run.end()
        yield letters.findall(text, start, end)
        start = end


def count_words(documents: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """``(word, n)`` of every run of letters in the texts that is long and frequent enough.

    Each task adds up its own words before they are shuffled, so a frequent word is one row of each.
    Null and empty texts have no words.
    """
    limit_text_batches(documents.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, held = re.compile(f"[{LETTERS}]+"), Counter()

        def rows() -> pd.DataFrame:
            long = [(w, n) for w, n in held.items() if len(w) >= min_length]
            return pd.DataFrame(long, columns=["word", "n"])

        for batch in batches:
            for text in batch["text"].dropna():
                for words in words_of(text, letters):
                    held.update(words)
                    if len(held) > WORDS_HELD:
                        yield rows()
                        held.clear()
        yield rows()

    partial = documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _fingerprints(word: str) -> tuple[list[str], list[str]]:
    """Short stand-ins for a long word's rotations: whole ones, and those without their last character.

    A stand-in has the length and place of the rotation and three polynomial hashes of its letters.
    Leaving out a character changes the hash by a known amount, so all of them take linear time.
    """
    codes = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    size, whole, skipping = len(codes), [], []
    for prime in PRIMES:
        p, powers = np.uint64(prime), np.ones(1, dtype=np.uint64)
        while len(powers) < size:
            powers = np.concatenate([powers, powers * np.uint64(pow(BASE, len(powers), prime)) % p])
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:size] % p)]) % p
        after = (upto[-1] + p - upto[1:]) % p * np.uint64(pow(BASE, -1, prime)) % p
        whole.append(int(upto[-1]))
        skipping.append((upto[:-1] + after) % p)
    own = ":".join(map(str, whole))
    return ([f"{END}{size}:{i}:{own}" for i in range(size + 1)],
            [f"{END}{size - 1}:{i}:{a}:{b}:{c}" for i, (a, b, c) in enumerate(zip(*(x.tolist() for x in skipping)))])


def rotations(word: str) -> Iterator[tuple[str, bool, bool]]:
    """``(prefix, skips, first)`` of a word's rotations, whole and without their last character.

    ``skips`` tells that a character was left out, and ``first`` that it isn't preceded by its like:
    leaving out any of several equal characters gives the same word, which should count once.
    """
    size, turned = len(word), word + END + word
    spelt = size - 1 <= SPELT_OUT, size <= SPELT_OUT
    skipping, whole = None, None
    if not all(spelt):
        whole, skipping = _fingerprints(word)
    for i in range(size + 1):
        yield turned[i:i + size + 1] if spelt[1] else whole[i], False, False
    for i in range(size):
        yield turned[i + 1:i + 1 + size] if spelt[0] else skipping[i], True, i == 0 or word[i - 1] != word[i]


def _turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["prefix", "skips", "first", "id", "n"]
    for batch in batches:
        rows: list[tuple] = []
        for id_, word, n in zip(batch["id"], batch["word"], batch["n"]):
            for rotation in rotations(word):
                rows.append((*rotation, id_, n))
                if len(rows) >= ROTATIONS_HELD:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word of each group of equal prefixes: how many neighbours it has there, and the most frequent."""
    def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
        prefix = rows["prefix"].to_numpy()
        same = prefix[1:] == prefix[:-1]
        rows = rows[np.r_[False, same] | np.r_[same, False]]
        found = []
        for _, group in groupby(zip(*(rows[c].tolist() for c in ("prefix", "skips", "first", "n", "id"))), lambda r: r[0]):
            group = [(skips, first, (n, -id_)) for _, skips, first, n, id_ in group]
            shorter = [m for skips, _, m in group if not skips]  # one at most
            replaced = sorted((m for skips, _, m in group if skips), reverse=True)
            longer = sorted((m for skips, first, m in group if first), reverse=True)
            for skips, first, own in group:
                near = replaced if skips else longer
                count = len(near) - skips + (len(shorter) if first else 0)
                if count:
                    top = max([m for m in near[:2] if m != own] + (shorter if first else []))
                    found.append((-own[1], count, top[0], -top[1]))
        return pd.DataFrame(found, columns=["id", "near", "best_n", "best_id"])

    kept = None
    for batch in batches:
        batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if not len(batch):
            continue
        last = batch["prefix"] == batch["prefix"].iloc[-1]
        yield neighbours(batch[~last])
        kept = batch[last]
    if kept is not None:
        yield neighbours(kept)


def _roots(forms: DataFrame) -> DataFrame:
    """``(id, root)``: the end of each chain of ``(id, form)``. Every step doubles the links followed."""
    roots = forms.select("id", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(counts: DataFrame, min_ratio: int = 5) -> DataFrame:
    """Group the words of ``counts(word, n)`` under the spelling that they most likely stand for.

    Two words are near if one inserted, deleted or replaced character makes them equal. A word's form is
    its most frequent near word (ties: the first in code-point order), if that is at least ``min_ratio``
    times as frequent. Returns ``(word, form, root, n, n_near, form_n)``: ``root`` is where following
    forms ends, the word itself if it has none, and ``n_near`` counts the near words.

    A group of rotations holds a word for each letter of the alphabet at most. Words are distinct and
    not null; an empty table gives an empty result.
    """
    # Numbers in code-point order, so that longer rows needn't carry words to break ties.
    words = materialize(counts.select("word", "n").orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    turned = words.mapInPandas(_turn, "prefix string, skips boolean, first boolean, id long, n long")
    found = turned.repartition("prefix").sortWithinPartitions("prefix").mapInPandas(
        _scan, "id long, near long, best_n long, best_id long")
    near = materialize(found.groupBy("id").agg(
        F.sum("near").alias("n_near"), F.max(F.struct("best_n", (-F.col("best_id")).alias("order"))).alias("best")), "near-words")
    forms = near.join(words, "id").where(F.col("best.best_n") >= min_ratio * F.col("n")).select(
        "id", (-F.col("best.order")).alias("form"), F.col("best.best_n").alias("form_n"))
    forms = materialize(forms, "spelling-forms")
    named = lambda column: words.select(F.col("id").alias(f"{column}_id"), F.col("word").alias(column))
    chosen = (forms.withColumnRenamed("form", "form_id").join(_roots(forms).withColumnRenamed("root", "root_id"), "id")
              .join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "root", "form_n"))
    return words.join(near.select("id", "n_near"), "id", "left").join(chosen, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
