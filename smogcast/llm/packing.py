"""Pack tokenised documents into fixed-size training sequences without changing their order.

Documents are laid end to end and cut into windows of at most ``capacity`` tokens. Dynamic
programming over document and sentence ends picks the cuts with the least padding plus
penalties for truncated documents. A monotone queue holds the best earlier cut within reach, so
the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import limit_text_batches

SENTENCE_CUT = 4  # penalty, in tokens of padding, for ending a window between two sentences of a document
INNER_CUT = 24  # the same inside a sentence
WINDOW_COST = 8  # for each window, so that short ones stay rare
INNER_STEP = 128  # cuts inside sentences are considered at every so many tokens
LEAST_POWER = 512  # shorter windows are always padded
BLOCK_TOKENS = 1_000_000  # tokens that a task holds while it chooses cuts
CACHED_WORDS = 400_000  # about 80 MB in each Python worker


class WordTokenizer:
    """Encodes texts word by word, and each distinct word once while it stays in the cache.

    Exact for tokenizers that drop white space before they merge, so that no token spans two words.
    """

    DIVIDER = "\0"  # set between new words, so that many are encoded in one call
    # The divider, what only str.split takes for white space, special tokens, and a letter whose
    # lower case depends on its neighbours: texts with any of these are encoded as a whole.
    UNUSUAL = ("\0", "\x1c", "\x1d", "\x1e", "\x1f", "<|", "\u03a3")

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        self.cached_words = cached_words
        self.divider = self._ids(self.DIVIDER)
        self.folds_case = np.array_equal(self._ids("A"), self._ids("a"))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(f" {self.DIVIDER} ".join(words))
        ends = np.append(np.flatnonzero(ids == self.divider[0]), len(ids)) * 4
        data = ids.tobytes()
        starts = [0, *(ends[:-1] + 4).tolist()]
        self.cache.update(zip(words, (data[a:b] for a, b in zip(starts, ends.tolist()))))

    def _words(self, text: str) -> list[str] | None:
        """The words of a text, in lower case if the tokenizer lowers it anyway; null if they can't stand alone."""
        if len(self.divider) != 1 or any(x in text for x in self.UNUSUAL):
            return None
        if self.folds_case and is_normalized("NFC", text) and is_normalized("NFC", lower := text.lower()):
            return lower.split()
        return text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [self._words(t) for t in texts]
        if len(self.cache) > self.cached_words:  # frequent words came early, so the first half stays
            self.cache = dict(islice(self.cache.items(), self.cached_words // 2))
        new = list(set().union(*filter(None, words)).difference(self.cache))
        if new:
            self._learn(new)
        return [self._ids(t) if w is None else np.frombuffer(b"".join(map(self.cache.__getitem__, w)), dtype="<u4")
                for t, w in zip(texts, words)]

    def sentence_ends(self) -> np.ndarray:
        """A mask over the token ids: true for those that are nothing but closing punctuation."""
        vocabulary = self.tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, number in vocabulary.items():
            mask[number] = bool(re.fullmatch(r"[.!?]+(</w>)?", token))
        return mask


@cache
def word_tokenizer(path: str, cached_words: int) -> WordTokenizer:
    """One tokenizer for each Python worker, which keeps its cache from task to task."""
    return WordTokenizer(path, cached_words)


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """The cheapest window ends among increasing ``positions``, of which the last must be one.

    A window costs its padding up to ``capacity``, or none if its length is a power of two,
    plus the penalty of its end. No two neighbouring positions may be over ``capacity`` apart.
    """
    at = np.r_[0, positions]
    exact: dict[int, list[int]] = {}
    power = LEAST_POWER
    while power < capacity:
        earlier = np.searchsorted(at, at - power)
        for j in np.flatnonzero((at >= power) & (at[earlier] == at - power)).tolist():
            exact.setdefault(j, []).append(int(earlier[j]))
        power *= 2
    at, costs = at.tolist(), [0, *penalties.tolist()]
    total, source = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + position, index), both increasing
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - capacity:
            queue.popleft()
        best, chosen = queue[0]
        best += capacity - here
        for i in exact.get(j, ()):
            if total[i] < best:
                best, chosen = total[i], i
        total[j] = best = best + costs[j] + WINDOW_COST
        source[j] = chosen
        best += here
        while queue and queue[-1][0] >= best:
            queue.pop()
        queue.append((best, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = source[j]
    return cuts[::-1]


@dataclass
class Piece:
    """A part of a document: its tokens from ``start`` on, of ``total`` in all."""

    doc: object
    start: int
    tokens: np.ndarray
    total: int


def _pack(pieces: list[Piece], ends: np.ndarray, capacity: int, sequence: int,
          last: bool) -> tuple[pd.DataFrame, list[Piece], int]:
    """Cut a run of pieces into sequences; unless it is the last run, its final window stays open."""
    tokens = np.concatenate([p.tokens for p in pieces])
    bounds = np.cumsum([len(p.tokens) for p in pieces])
    penalty = np.full(len(tokens) + 1, -1)
    penalty[INNER_STEP::INNER_STEP] = INNER_CUT
    penalty[np.flatnonzero(ends[tokens]) + 1] = SENTENCE_CUT
    penalty[bounds] = 0
    positions = np.flatnonzero(penalty[1:] >= 0) + 1
    cuts = choose_cuts(positions, penalty[positions], capacity)
    cuts = np.array(cuts if last else cuts[:-1], dtype=np.int64)
    stop = int(cuts[-1]) if len(cuts) else 0
    starts = np.union1d(np.r_[0, cuts], np.r_[0, bounds])
    starts = starts[starts < len(tokens)]
    stops = np.r_[starts[1:], len(tokens)]
    first = np.r_[0, bounds]
    rows, rest = [], []
    for a, b, piece, window in zip(starts.tolist(), stops.tolist(), np.searchsorted(bounds, starts, "right").tolist(),
                                   np.searchsorted(cuts, starts, "right").tolist()):
        whole = pieces[piece]
        start = whole.start + a - int(first[piece])
        if a < stop:
            offset = a - (int(cuts[window - 1]) if window else 0)
            rows.append((whole.doc, start, b - a, tokens[a:b].tobytes(), whole.total, sequence + window, offset))
        else:
            rest.append(Piece(whole.doc, start, tokens[a:b].copy(), whole.total))
    columns = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    return pd.DataFrame(rows, columns=columns), rest, sequence + len(cuts)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens, in the order of the rows.

    Returns one row per piece of a document: ``id_col``, ``start`` (tokens of the document before
    it), ``length``, ``tokens`` (its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``
    (with the closing ``end_id``), ``sequence_id`` and ``offset`` (the place in that sequence).
    Every token lies in exactly one piece.

    Each input partition is packed by itself, so texts are never shuffled and only the last
    window of a partition may be much emptier. A task holds about a million tokens, or one
    document if that is longer, and ``cached_words`` encoded words: more cost memory and save time. Sequence ids derive from the partition, so a task that runs again
    gives the same rows. A null or empty text is only its ``end_id``; ids may be null or
    repeated; other columns are ignored; an empty table gives an empty result.
    """
    limit_text_batches(documents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path, cached_words)
        ends = tokenizer.sentence_ends()
        sequence = TaskContext.get().partitionId() << 33
        pieces: list[Piece] = []
        size = 0
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for low in range(0, len(texts), 100):
                encoded = tokenizer.encode(texts[low:low + 100])
                for doc, ids in zip(batch["id"].iloc[low:low + 100], encoded):
                    ids = np.append(ids, np.uint32(end_id))
                    pieces.append(Piece(None if pd.isna(doc) else doc, 0, ids, len(ids)))
                    size += len(ids)
                if size >= BLOCK_TOKENS:
                    rows, pieces, sequence = _pack(pieces, ends, capacity, sequence, last=False)
                    size = sum(len(p.tokens) for p in pieces)
                    yield rows
        if pieces:
            yield _pack(pieces, ends, capacity, sequence, last=True)[0]

    kind = documents.schema[id_col].dataType.simpleString()
    packed = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
