"""The corpus operators against brute force, round trips and rows that are null, empty, tied or repeated."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.llm import golay, impact_search, langid, mixing, packing, pii, quality_model, quality_rules, sharding, simhash, warc
from smogcast.llm.queries import SIMILAR_VECTORS_SQL, similar_vectors, tokenizer_path
from tests.conftest import assert_same_rows, duck_rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, tokens string"
WORDS = "the of river stone light and under over paper to bridge in cloud garden winter is market".split()


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up rows: plain texts, copies, near copies, null and empty texts, a null id, a long text, an extra column."""
    long = _text(1, 200)
    rows = [(i, _text(i), "en", f"s{i % 3}", None, "x") for i in range(40)]
    rows += [(100 + i, _text(3), "en", None, 5, None) for i in range(6)]
    rows += [(200, long, "en", "s0", None, "x"), (201, long.replace("river", "river ", 1) + " the", None, "s0", None, "x")]
    rows += [(300, None, None, None, None, None), (301, "", "en", "s1", 0, "x"), (302, " \n\t ", "en", "s1", 4, "x")]
    rows += [(None, _text(5), "en", "s1", 1, "x"), (303, "word " * 20_000, "en", "s1", 1, "x"), (39, _text(39), "en", "s0", None, "x")]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_similar_vectors_match_all_pairs(spark, sf0001):
    assert_same_rows(similar_vectors(spark, sf0001), duck_rows(sf0001, SIMILAR_VECTORS_SQL), key=["query_id", "rank"])


def test_search_leaves_out_broken_vectors_and_breaks_ties_by_id(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [-1.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = impact_search.top_k(vectors, F.col("vec_id") == 0, 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2048), (0, 2, 2, 2048), (0, 3, 6, -4096)]
    assert impact_search.top_k(vectors.limit(0), F.col("vec_id") == 0, 3).count() == 0


def test_quality_measures_match_a_plain_count(documents, nothing):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.judge_quality(documents).collect():
        text = r["row"]["text"] or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen, covered = Counter(grams), set()
        for i, g in enumerate(grams):
            covered |= set(range(i, i + 5)) if seen[g] > 1 else set()
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])
    assert quality_rules.judge_quality(nothing).count() == 0


def test_archives_round_trip_in_order(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "z" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://h{i % 2}.example.com/{9 - i}", x) for i, x in enumerate(html)],
                                  "page_id long, url string, html string")
    found = warc.archive_pages(pages, str(tmp_path / "warc")).collect()
    assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)
    for r in found:
        payload = (html[r["page_id"]] or "").encode()
        first = min(i for i, x in enumerate(html) if (x or "") == (html[r["page_id"]] or ""))
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == r["page_id"] else ("revisit", first))
    assert len(found) == len(html)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 30))) for _ in range(k)]
        assert list(warc.LoserTree([iter([(x, x) for x in r]) for r in runs])) == sorted(sum(runs, []))


def test_personal_data_equals_the_patterns_on_random_text():
    """The text is random noise around characters that matter; no address or number in it is real."""
    rng = random.Random(1)
    parts = ["1", "45", "4111111111111111", "@", "@", ".", "a", "b-", "+", "+1", " ", "-", "(", "255.", "300.", "é", "٣", "x.y", "\n"]
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want = [("email", *m.span()) for m in re.finditer(email, text)]
        want += [("ip", *m.span()) for m in re.finditer(ip, text) if max(map(int, m[0].split("."))) <= 255]
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 13 <= len(digits(m)) <= 19 and pii.passes_luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert [s for s in pii.find_spans(text) if s[0] != "account"] == want


def test_redaction_keeps_clean_texts(documents, spark):
    assert pii.redact_personal_data(documents).select("doc_id", "text").exceptAll(documents.select("doc_id", "text")).isEmpty()
    made_up = spark.createDataFrame([(1, "to a.b@c.example or +1 (555) 010-9999", 0)], "doc_id long, text string, n_chars int")
    assert tuple(pii.redact_personal_data(made_up).first()) == (1, "to <EMAIL> or <PHONE>", 21)


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for place in rng.choice(64, i % 4, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(place)
    keys = [set(zip(*(x.tolist() for x in golay.fuzzy_keys(v)))) for v in (a, b)]
    assert len({row for row, _ in keys[0] & keys[1]}) == len(a)


@pytest.mark.parametrize("bucket_rows", [2, 20_000])
def test_near_duplicates_match_all_pairs(documents, nothing, bucket_rows):
    rows = simhash.near_duplicates(documents, bucket_rows=bucket_rows).collect()
    assert len(rows) == documents.count()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows if r["doc_id"] is not None}
    component = {i: i for i in prints}
    for _ in prints:
        before = dict(component)
        for i, j in combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                component[i] = component[j] = min(component[i], component[j])
        if before == component:
            break
    assert all(r["component_id"] == component[r["doc_id"]] for r in rows if r["doc_id"] is not None)
    assert simhash.near_duplicates(nothing).count() == 0
    kept = simhash.keep_representatives(documents)
    assert kept.columns == documents.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({*component.values(), None})


@pytest.mark.parametrize("pairs, bucket_rows", [(10, 20_000), (100, 20_000), (100, 50)], ids=["small", "large", "split"])
def test_links_between_fingerprints_that_differ_in_the_top_bit(spark, pairs, bucket_rows):
    # Different pairs are far apart in the first 24 bits. All share the last 40 bits, and so one bucket;
    # the 0b111 sets the two of a pair apart in every other key.
    words = np.arange(pairs) << 12 | golay.PARITIES[:pairs] ^ 0b111
    rows = []
    for i, word in enumerate(words.tolist()):
        first = word << 40 | 0xFFFFFF << 16
        second = first ^ 1 << 63 ^ 1 << 43 + i % 20 ^ (1 << 43 + (i + 1) % 20 if i % 2 else 0)
        rows += [(int(np.uint64(fp).astype(np.int64)), 2 * i + j) for j, fp in enumerate((first, second))]
    nodes = spark.createDataFrame(rows, "fp long, node long")
    links = simhash.fingerprint_links(nodes, 3, bucket_rows).collect()
    assert {frozenset(r) for r in links} == {frozenset((2 * i, 2 * i + 1)) for i in range(pairs)}


def test_packing_keeps_every_token_once(documents, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path())
    rows = packing.pack_documents(documents, tokenizer_path(), capacity=512).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    sequences: dict[int, list] = {}
    for doc in set(texts) - {39}:  # id 39 is there twice
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(p["tokens"] for p in pieces), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc], add_special_tokens=False).ids, 2]
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert packing.pack_documents(nothing, tokenizer_path()).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(50):
        at = np.unique(rng.integers(1, 3000, 25))
        at = np.unique(np.r_[at, np.arange(600, at[-1], 600)])
        cost = rng.integers(0, 30, len(at))
        price = lambda cuts: sum((0 if (n := b - a) & (n - 1) == 0 and n >= 512 else 1024 - n) + packing.WINDOW_COST + c
                                 for a, (b, c) in zip([0, *(x for x, _ in cuts)], cuts))
        best = {0: 0}
        for j, end in enumerate(at.tolist()):
            best[end] = min(best[a] + price([(end - a, cost[j])]) for a in best if end - a <= 1024)
        costs = dict(zip(at.tolist(), cost.tolist()))
        assert price([(c, costs[c]) for c in packing.choose_cuts(at, cost, 1024)]) == best[int(at[-1])]


def test_quality_model_holds_on_new_documents(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    labelled = documents.join(labels, "doc_id")
    model = quality_model.fit_quality_model(documents, labels.where("doc_id % 2 = 0"))
    scored = quality_model.score_quality(labelled.where("doc_id % 2 = 1"), model).select("quality", "predicted").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in scored]) > 0.9
    assert 0 <= model.score(None) <= 1
    assert quality_model.fit_quality_model(documents, labels.limit(0)) is None


def test_mixing_meets_its_limits(documents, nothing):
    size = mixing.token_count(F.col("text"))
    total = documents.agg(F.sum(size)).first()[0]
    mixed = mixing.mix_sources(documents, min_entropy=None, max_repeats=1.0)
    assert abs(mixed.count() - documents.count()) <= 1
    mixed = mixing.mix_sources(documents.where("doc_id < 100"), min_entropy=1.0, max_repeats=None)
    sums = [r[1] for r in mixed.groupBy("source").agg(F.sum(size)).collect()]
    assert max(sums) - min(sums) <= 2 * 120 and total
    assert mixing.mix_sources(nothing).count() == 0


def test_languages_hold_on_new_documents(spark, sf001, nothing):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = langid.fit_language_model(documents.where("doc_id % 2 = 0"))
    judged = langid.identify_languages(documents.where("doc_id % 2 = 1"), model).select("lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in judged]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 _",)], "text string")
    assert {r["lang_pred"] for r in langid.identify_languages(odd, model).collect()} == {"und"}
    assert langid.identify_languages(nothing, langid.fit_language_model(nothing)).count() == 0


def test_shards_are_even_and_without_gaps(documents, spark, sf001, nothing):
    shards = sharding.shard_documents(spark.read.parquet(os.path.join(sf001, "documents.parquet")), 8)
    sizes = [r[1] for r in shards.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
    placed = sharding.shard_documents(documents, 3).collect()
    assert len(placed) == documents.count()
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(nothing, 3).count() == 0
