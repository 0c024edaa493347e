"""Odd input: few or no labels, clashing column names, numbers that aren't letters, more runs than a merge may read."""

from __future__ import annotations

import os
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from smogcast.llm import langid, mixing, pii, quality_model, simhash, warc
from smogcast.llm.queries import tokenizer_path

PROSE = "The river runs under the old stone bridge and past the market in winter. "


def test_documents_stay_if_no_language_is_known(spark):
    documents = spark.createDataFrame([(1, PROSE, None), (2, None, None)], "doc_id long, text string, lang string")
    model = langid.fit_language_model(documents)
    assert model is None
    assert langid.keep_identified(documents, model).collect() == documents.collect()


def test_number_signs_are_no_letters(spark):
    documents = spark.createDataFrame([(i, PROSE * (i % 3 + 1), "en") for i in range(9)], "doc_id long, text string, lang string")
    model = langid.fit_language_model(documents)
    texts = spark.createDataFrame([("½ 3",), ("²",), ("_",), ("a",)], "text string")
    assert [r["lang_pred"] for r in langid.identify_languages(texts, model).collect()] == ["und", "und", "und", "en"]


def test_any_number_of_leading_zeros_in_an_address():
    zeros = "0" * 5000
    assert pii.find_spans(f"{zeros}.1.2.3")[0] == ("ip", 0, 5006)
    assert pii.find_spans(f"{zeros}1.1.2.3 and {zeros}256.1.1.1") == [("ip", 0, 5007)]


def test_fingerprint_counts_every_shingle(monkeypatch):
    """The bits of each shingle's hash, counted one by one, whatever the size of the slices."""
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    for text in (PROSE * 3, "One  two\tTHREE", "a b", "É é x\u00a0y z", "w " * 50):
        words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == want


@pytest.mark.parametrize("bad", [1, 8])
def test_a_few_labels_make_a_model(spark, bad):
    texts = [PROSE + str(i) for i in range(30)] + [f"BUY now!!! $$$ cheap {i} " * 4 for i in range(bad + 1)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = documents.where(F.col("doc_id") < 30 + bad).select("doc_id", (F.col("doc_id") < 30).cast("int").alias("quality"))
    scores = [r["score"] for r in quality_model.score_quality(documents, quality_model.fit_quality_model(documents, labels)).collect()]
    assert scores[-1] < min(scores[:30])
    assert quality_model.fit_quality_model(documents, labels.where("quality = 1")) is None


def test_columns_may_have_the_names_of_helpers(spark):
    names = ["weight", "full", "end", "rest", "times", "row", "place", "tokens", "mix_pass"]
    documents = spark.createDataFrame([(i, PROSE * (i % 4), f"s{i % 3}", *range(9)) for i in range(60)],
                                      "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == ["doc_id", "text", "source", *names[:-1], "mix_pass", "mix_order", "mix_weight"]
    plain = mixing.mix_sources(documents.select("doc_id", "text", "source"))
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(r["doc_id"] for r in plain.collect())


@pytest.mark.parametrize("most", [2, 3, 50])
def test_runs_are_merged_in_as_many_passes_as_they_need(spark, tmp_path, most):
    columns = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in warc.INDEX.split(", ")[2:]]
    key = F.format_string("%04d", F.pmod(F.col("id") * 7919, F.lit(500)))
    rows = spark.range(500).repartition(9).select(key.alias("sort_key"), F.col("id").alias("page_id"), *columns)
    rows.sortWithinPartitions("sort_key").write.parquet(str(tmp_path / "runs"))
    runs = spark.read.parquet(str(tmp_path / "runs")).inputFiles()
    assert len(runs) == 9
    merged = warc.merge_runs(spark, sorted(runs), ["0100", "0350"], most).collect()
    assert [r["sort_key"] for r in merged] == [f"{i:04}" for i in range(500)]
    assert [r["part"] for r in merged] == [0] * 100 + [1] * 250 + [2] * 150


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ or not os.path.exists(tokenizer_path()), reason="no tokenizer file")
@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_runs_over_odd_rows(spark, tmp_path, labelled):
    texts = [f"{PROSE}{PROSE}{i} " + " ".join(f"w{i * k % 97}" for k in range(40)) for i in range(40)]
    rows = [(i, t, "en" if labelled else None, f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[1], None, None, 1), (101, None, None, None, None), (102, "", "en", "s1", 0), (103, "0" * 5000 + ".1.2.3", None, "s0", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in packed}
    assert ids and 100 not in ids
    assert len(ids) > 30
