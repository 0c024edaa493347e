"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text reports the places where personal data can begin or must pass:
at-signs, plus signs, digits, the ``://`` of a scheme, and words that announce an identifier.
A small parser for each kind then expands the anchor to the exact boundaries and validates it.
Only the surroundings of anchors are ever parsed.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import limit_text_batches

KINDS = ("email", "ip", "card", "phone", "account")
SPANS = "array<struct<kind:string,start:long,end:long>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words that announce a credential or an account number, in the spellings searched for.
CUES = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key", "account", "iban", "login")
ASSIGNED = re.compile(r"""["']?[ ]{0,3}[:=][ ]{0,3}["']?([A-Za-z0-9_+/.~-]{8,})""")
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
USER_INFO = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?(?=@)")


@cache
def anchors():
    """The automaton over all anchors; its values name the kind of anchor and its length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    automaton.add_word("://", ("scheme", 3))
    automaton.add_word("AKIA", ("key", 4))
    for cue in CUES:
        for spelling in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(spelling, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def email_start(text: str, at: int, low: int) -> int:
    """Where the local part before the at-sign begins, not before ``low``."""
    reach = 64
    while True:
        begin = max(low, at - reach)
        start = begin + len(text[begin:at].rstrip(LOCAL))
        if start > begin or begin == low:
            return start
        reach *= 4


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """The spans ``(kind, start, end)`` of a text in code points, by kind and then by place.

    Spans of one kind never overlap; those of different kinds may. A candidate that its kind's
    check rejects is dropped whole, and the search goes on behind it.
    """
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (anchor, length) in anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))
            inside = at > done["ip"] and "0" <= text[at - 1] <= "9"
            if at >= done["ip"] and not inside and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))))
        elif anchor == "at":
            start = email_start(text, at, done["email"]) if at > done["email"] else at
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "plus":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif at >= done["account"]:
            if anchor == "cue":
                alone = not (at and text[at - 1].isalnum())
                m = ASSIGNED.match(text, last + 1) if alone else None
                if m and any(c.isdigit() for c in m[1]):
                    take("account", *m.span(1))
            elif anchor == "key":
                if not (at and text[at - 1].isalnum()) and (m := ACCESS_KEY.match(text, at)):
                    take("account", *m.span())
            elif m := USER_INFO.match(text, last + 1):
                take("account", *m.span())
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts: list[str] = []
    at = 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in find_spans(text)):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, -end)
    return "".join(parts) + text[at:] if parts else text


def personal_data(text: Column) -> Column:
    """All spans of a text as an array of ``kind, start, end``; empty for null and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] for t in texts],
                         dtype=object)

    return spans(text)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` for every row, with an empty array where nothing was found; no rows for an empty table."""
    limit_text_batches(documents.sparkSession)
    return documents.select(id_col, personal_data(F.col(text_col)).alias("spans"))


def redact_personal_data(documents: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """The documents with their personal data replaced; ``length_col``, if there is one, follows the text.

    Null texts stay null. Every row stays, and other columns are passed through. An empty table gives an
    empty result.
    """
    limit_text_batches(documents.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    redacted = documents.withColumn(text_col, clean(F.col(text_col)))
    if length_col not in documents.columns:
        return redacted
    return redacted.withColumn(length_col, F.char_length(text_col).cast(documents.schema[length_col].dataType))
