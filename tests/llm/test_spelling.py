"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from smogcast.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], ratio: int) -> set:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def grouped(spark, counts: dict[str, int]) -> set:
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    return {tuple(r) for r in spelling.spelling_variants(table).collect()}


def test_variants_match_all_pairs(spark):
    rng, counts = random.Random(4), {}
    for _ in range(700):
        counts["".join(rng.choice("abé") for _ in range(rng.randint(3, 7)))] = 5 ** rng.randint(0, 6)
    assert grouped(spark, counts) == plain_variants(counts, 5)


def test_long_words_match_all_pairs(spark):
    """Around the length from which rotations are fingerprints, and far beyond it."""
    counts = {}
    for size in (spelling.SPELT_OUT - 1, 5000):
        base = "ab" * size
        for i in range(4):
            word = base[:size + i]
            for variant in (word, word[:7] + word[8:], word[:-1] + "z", word[:3] + "q" + word[4:], "a" + word):
                counts[variant] = 7 ** (len(counts) % 5)
    assert grouped(spark, counts) == plain_variants(counts, 5)


def test_words_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 10)
    texts = ["Straße élan ÉLAN élan", None, "", "123 --", "Market market MARKET's x×y", "longest" * 30 + " market"]
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter(re.findall("[a-zÀ-ÿ]+", " ".join(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in texts if t)))
    found = {r["word"]: r["n"] for r in spelling.count_words(documents, min_length=4, min_count=1).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 4}
    assert [r["word"] for r in spelling.count_words(documents, min_length=4, min_count=3).collect()] == ["market"]
    assert list(spelling.words_of("Straße élan market", re.compile("[a-zß-ÿ]+"))) == [["straße", "élan"], ["market"]]


def test_no_words_give_no_variants(spark):
    assert grouped(spark, {}) == set()
