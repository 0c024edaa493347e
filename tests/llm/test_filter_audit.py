"""The filter audit against filtering document by document, in every order."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from smogcast.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(documents, labels) -> dict:
    """Apply the filters one after another to lists of documents."""
    quality, toxic = {i: q for i, q, _ in labels}, {i: t for i, _, t in labels}
    least = {}
    for i, text, _ in documents:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    parts = {}
    for i, text, part in documents:
        text = text or ""
        words = WORD.findall(text)
        parts.setdefault(part or "", []).append((i, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and least[text] < i}))
    result, shapley = {}, {}
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, own in enumerate(order, 1):
                gone = [r for r in left if r[1][own]]
                left = [r for r in left if not r[1][own]]
                fails = [r for r in rows if r[1][own]]
                result[part, order, step] = (
                    len(left), len(gone), len(fails) - len(gone), sum(sum(r[1].values()) == 1 for r in fails),
                    sum(quality.get(r[0]) == 1 for r in gone), sum(toxic.get(r[0]) == 1 for r in gone))
                shapley[part, own] = shapley.get((part, own), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def audited(spark, documents, labels):
    docs = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, source string, digest string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    failures = filter_audit.text_failures(F.col("text"))
    judged = filter_audit.judge_documents(docs.repartition(3), marks, failures)
    return filter_audit.audit_filters(judged, [*failures, "E"])


def test_audit_matches_filtering_one_by_one(spark):
    varied = " ".join(f"word{i}" for i in range(220))
    texts = [varied, varied + " A|B", "Short TEXT", "the same " * 150, None, "", varied.upper(), " \n\t", varied, varied, "the same " * 150]
    documents = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts * 2)]
    documents += [(None, varied, ""), (None, "x", "s1"), (3, texts[3], "s0"), (50, varied + "é", "ü")]
    labels = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(18)] + [(99, 1, 1), (50, None, None)]
    found = audited(spark, documents, labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == plain_audit(documents, labels)


def test_an_empty_table_has_no_parts(spark):
    assert audited(spark, [], []).count() == 0
