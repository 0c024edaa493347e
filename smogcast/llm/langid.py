"""Language identification with a small byte-level convolutional network, trained in NumPy.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window; the highest
response of each filter goes into a softmax over the languages. Since a byte is one of 256
values, a filter is a table of one weight per place and byte, and its response a sum of looked-up
weights. A text is judged by all its windows together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import limit_text_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
WINDOWS_AT_ONCE = 64
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``tables`` has a row of 256 weights for each place of each filter, filter by filter."""

    languages: list[str]
    tables: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        return cls(languages, rng.normal(0, 0.3, (FILTERS * sum(WIDTHS), 256)).astype(np.float32),
                   np.zeros(n, np.float32), rng.normal(0, 0.3, (n, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each filter, its response at every place of every window."""
        index, row = windows.astype(np.intp), 0
        for width in WIDTHS:
            reach = windows.shape[1] - width + 1
            for _ in range(FILTERS):
                response = self.tables[row].take(index[:, :reach], mode="clip")
                for place in range(1, width):
                    response += self.tables[row + place].take(index[:, place:place + reach], mode="clip")
                row += width
                yield response

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """The highest response of each filter in each window."""
        return np.stack([r.max(axis=1) for r in self.responses(windows)], axis=1)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(text: str) -> np.ndarray:
    """The text's bytes as rows of WINDOW bytes, the last one filled up with zeros."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01,
          seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on passages cut to random lengths, so that short texts are learnt too."""
    languages = sorted(set(labels))
    net = ByteNetwork.new(languages, seed)
    rng = np.random.default_rng(seed)
    truth = np.array([languages.index(x) for x in labels], dtype=np.int64)
    data = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(data, texts):
        part = text.encode()[:WINDOW]
        row[:len(part)] = np.frombuffer(part, np.uint8)
    weights = [net.tables, net.bias, net.output, net.output_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for low in range(0, len(order), batch):
            rows = order[low:low + batch]
            lengths = np.where(rng.random(len(rows)) < 0.5, WINDOW, rng.integers(12, WINDOW, len(rows)))
            x = np.where(np.arange(WINDOW) < lengths[:, None], data[rows], 0).astype(np.uint8)
            responses = list(net.responses(x))
            where = np.stack([r.argmax(axis=1) for r in responses], axis=1)
            hidden = np.maximum(np.stack([r.max(axis=1) for r in responses], axis=1) + net.bias, 0)
            error = softmax(hidden @ net.output + net.output_bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            back = error @ net.output.T * (hidden > 0)
            tables = np.zeros_like(net.tables)
            row = 0
            for i, width in enumerate(np.repeat(WIDTHS, FILTERS)):
                for place in range(width):
                    seen = x[np.arange(len(x)), where[:, i] + place]
                    tables[row + place] = np.bincount(seen, back[:, i], 256)
                row += width
            step += 1
            for w, g, (m, v) in zip(weights, (tables, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def training_passages(labelled: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> pd.DataFrame:
    """At most about ``per_language`` passages of each language, from anywhere in the texts."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "passage": []})
    draw = F.pmod(F.xxhash64(F.lit("passage"), id_col, text_col), F.lit(1_000_000)) / 1e6
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))
    place = F.pmod(F.xxhash64(text_col), F.greatest(F.char_length(text_col) - WINDOW, F.lit(1))) + 1
    return known.where(draw < share[F.col(lang_col)]).select(
        F.col(lang_col).alias("lang"), F.substr(F.col(text_col), place.cast("int"), F.lit(WINDOW)).alias("passage")
    ).orderBy("lang", "passage").toPandas()


def fit_language_model(labelled: DataFrame, per_language: int = 1500, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on a bounded sample of the labelled rows; null if none has a language and a letter."""
    sample = training_passages(labelled, per_language, id_col, text_col, lang_col)
    return train(sample["passage"].tolist(), sample["lang"].tolist()) if len(sample) else None


def _judge(net: ByteNetwork | None, texts: pd.Series) -> pd.DataFrame:
    found = [(UNDETERMINED, 0.0)] * len(texts)
    rows = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
    if rows:
        windows = [windows_of(texts.iloc[i]) for i in rows]
        sizes = np.array([len(w) for w in windows])
        stacked = np.concatenate(windows)
        logits = np.concatenate([net.logits(net.pooled(stacked[low:low + WINDOWS_AT_ONCE]))
                                 for low in range(0, len(stacked), WINDOWS_AT_ONCE)])
        mean = np.add.reduceat(logits, np.r_[0, np.cumsum(sizes)[:-1]]) / sizes[:, None]
        scores = softmax(mean.astype(np.float64))
        for i, s in zip(rows, scores):
            found[i] = (net.languages[int(s.argmax())], float(s.max()))
    return pd.DataFrame(found, columns=["lang", "score"])


def identify_languages(documents: DataFrame, net: ByteNetwork | None, text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """The documents with the predicted language and its probability, judged by the whole text.

    Both columns replace columns of those names. The language is ``und`` with score 0 where the
    text is null or has no letter, or if there is no model. Every row stays, repeated ones too; an empty
    table gives an empty result.
    """
    limit_text_batches(documents.sparkSession)

    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return _judge(net, texts)

    judged = documents.withColumn("_language", judge(F.col(text_col)))
    return judged.withColumns({lang_col: F.col("_language.lang"), score_col: F.col("_language.score")}).drop("_language")


def keep_identified(documents: DataFrame, net: ByteNetwork | None, min_score: float = 0.5,
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents whose language is recognised with at least ``min_score``, labelled with it.

    Null texts and texts without a letter go. Without a model nothing can be recognised, and every
    document stays as it is. An empty table gives an empty result.
    """
    if net is None:
        return documents
    judged = identify_languages(documents, net, text_col, "_predicted", "_score")
    kept = judged.where((F.col("_predicted") != UNDETERMINED) & (F.col("_score") >= min_score))
    return kept.withColumn(lang_col, F.col("_predicted")).select(documents.columns)
