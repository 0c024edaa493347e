"""A quality classifier by compression: good text compresses better with a dictionary of good text."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import limit_text_batches

PART = 1024  # bytes that are compressed at once; a dictionary tells little about longer runs
DICTIONARY = 65_536
LEVEL = 3
TELLING = 256  # characters from which on the compressed sizes alone decide
PASSAGE = 2048  # characters that a training text contributes


@dataclass
class CompressionModel:
    """Two dictionaries and a rising curve from the difference of the compressed sizes to a score."""

    good: bytes
    bad: bytes
    differences: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    scores: np.ndarray = field(default_factory=lambda: np.array([0.5]))
    share: float = 0.5  # of good texts among the labelled ones

    def __post_init__(self) -> None:
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": []}

    def difference(self, text: str | None) -> float:
        """How much smaller the text gets with the good dictionary than with the bad one, per byte."""
        if not self._compressors:
            for content in (self.bad, self.good):
                known = zstandard.ZstdCompressionDict(content)
                known.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=known))
        data = (text or "").encode()
        bad, good = (sum(len(c.compress(data[i:i + PART])) for i in range(0, len(data), PART))
                     for c in self._compressors)
        return (bad - good) / max(len(data), 1)

    def score(self, text: str | None) -> float:
        """The probability that the text is good; the shorter a text, the more it leans to the usual share."""
        x = self.difference(text)
        # A slight slope keeps texts in order where the curve is flat.
        told = 0.98 * np.interp(x, self.differences, self.scores) + 0.01 * (1 + np.tanh(5 * x))
        return float(self.share + (told - self.share) * min(len(text or "") / TELLING, 1))


def rising_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The best rising step function of ``y`` over ``x``, as the middles and heights of its steps.

    Neighbours of falling height are pooled until none is left. Steps start as ``least`` points each.
    """
    order = np.argsort(x, kind="stable")
    steps: list[list[float]] = []  # weight, weighted x, weighted y
    for rows in np.array_split(order, max(len(x) // least, 1)):
        w = weight[rows]
        steps.append([w.sum(), w @ x[rows], w @ y[rows]])
        while len(steps) > 1 and steps[-2][2] * steps[-1][0] >= steps[-1][2] * steps[-2][0]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    w, wx, wy = np.array(steps).T
    return wx / w, wy / w


def fit_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = 1500, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality") -> CompressionModel | None:
    """Build the dictionaries and calibrate the score on labelled texts (label 1 is good).

    Learns from a sample of about ``per_label`` passages of each label, drawn evenly from the labels
    and from anywhere in the texts. Half of it makes the dictionaries, half the curve from size to
    score; a label with one text only uses it for both. The labels are drawn before they meet the texts, so
    no text is shuffled. Returns null only if one of the labels has no text at all.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    counts = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col(label_col) == 1, per_label / counts[1]).otherwise(per_label / counts[0])
    draw = F.pmod(F.xxhash64(F.lit("passage"), id_col), F.lit(1_000_000)) / 1e6
    drawn = documents.where(F.char_length(text_col) > 0).select(id_col, text_col).join(
        F.broadcast(known.where(draw < share)), id_col)  # about 2 * per_label rows, whatever the input
    place = F.pmod(F.xxhash64(text_col), F.greatest(F.char_length(text_col) - PASSAGE, F.lit(1))) + 1
    sample = drawn.select(
        F.col(label_col).alias("label"), F.substr(F.col(text_col), place.cast("int"), F.lit(PASSAGE)).alias("passage"),
        F.xxhash64(F.lit("order"), id_col).alias("order")).toPandas().sort_values(["order", "passage"])
    if sample["label"].nunique() < 2:
        return None
    build = [sample[sample["label"] == k][::2]["passage"] for k in (1, 0)]
    model = CompressionModel(*(_dictionary(list(passages)) for passages in build))
    rest = pd.concat([part[1::2] if len(part) > 1 else part for part in (sample[sample["label"] == k] for k in (0, 1))])
    x = np.array([model.difference(t) for t in rest["passage"]])
    y = rest["label"].to_numpy(dtype=float)
    whole = counts[0] + counts[1]
    weight = np.where(y == 1, counts[1] / whole / max(y.mean(), 1e-9), counts[0] / whole / max(1 - y.mean(), 1e-9))
    model.share = counts[1] / whole
    model.differences, model.scores = rising_curve(x, y, weight, least=min(15, max(len(x) // 8, 1)))
    return model


def _dictionary(passages: list[str]) -> bytes:
    """A trained dictionary, or the passages' own text where there are too few to train one."""
    samples = [p.encode() for p in passages]
    try:
        return zstandard.train_dictionary(min(DICTIONARY, sum(map(len, samples)) // 4), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY:]


def score_quality(documents: DataFrame, model: CompressionModel | None, threshold: float = 0.3,
                  text_col: str = "text", score_col: str = "score", predicted_col: str = "predicted") -> DataFrame:
    """The documents with the probability of being good, and 1 if it reaches ``threshold``, else 0.

    Whole texts are scored. An empty table gives an empty result. Null and empty texts get the score of a text that tells nothing; so do
    all texts if there is no model. The two columns replace columns of those names.
    """
    limit_text_batches(documents.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) if model else 0.5 for t in texts], dtype=float)

    scored = documents.withColumn(score_col, score(F.col(text_col)))
    return scored.withColumn(predicted_col, (F.col(score_col) >= threshold).cast("int"))
