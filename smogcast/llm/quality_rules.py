"""Document quality rules: a table of thresholds compiled into one native projection."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5  # words

# Frequent function words of English, German, French and Spanish. They hardly ever miss from prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht",
    "le", "la", "les", "des", "et", "du", "un", "une", "que", "pour",
    "el", "los", "de", "en", "y", "las", "por", "con", "se", "es",
)


class Rule(NamedTuple):
    """A measure must lie within bounds, in documents of at least ``from_words`` words."""

    measure: str
    low: float | None
    high: float | None
    from_words: int = 0


RULES = (
    Rule("mean_word_length", 2.0, 16.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None, from_words=50),
    Rule("duplicate_line_ratio", None, 0.3),
)


def _repeated_words(grams: Column, ordered: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``ordered`` has the windows by hash."""
    def repeated(item: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get(ordered, j)["gram"] == item["gram"], F.lit(False))
        return same(i - 1) | same(i + 1)

    places = F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    covered = F.aggregate(places, start, lambda acc, at: F.struct(
        (at + WINDOW).alias("end"), (acc["words"] + at + WINDOW - F.greatest(acc["end"], at)).alias("words")))
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), covered["words"]).otherwise(0).cast("long")


def measure(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents' own columns in a struct ``row``, beside the counts and ratios that rules can bound."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    hashed = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<long>"))
    grams = hashed.select("*", windows.alias("grams"))
    ordered = F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(
        F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))))
    counted = grams.select(
        "row", "n_symbols", "words", "lines", "grams", ordered.alias("ordered")).select(
        "row", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("grams"), F.col("ordered")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).alias("n_stop_words"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return counted.withColumns({
        "mean_word_length": F.col("word_chars") / words, "symbol_ratio": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words, "duplicate_line_ratio": F.col("n_dup_lines") / lines})


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table of rules as one condition: true if every measure lies within its bounds."""
    def holds(rule: Rule) -> Column:
        value = F.col(rule.measure)
        bounds = [value >= rule.low] * (rule.low is not None) + [value <= rule.high] * (rule.high is not None)
        return reduce(Column.__and__, bounds, F.lit(True)) | (F.col("n_words") < rule.from_words)

    return reduce(Column.__and__, map(holds, rules), F.lit(True))


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10,
                  max_repeat_percent: int = 20, text_col: str = "text") -> DataFrame:
    """Measure every document and say whether it passes.

    Returns ``row`` (a struct of the document's own columns, whatever their names), the measures,
    ``base_failed`` (too few words, or too many of them in windows of five that recur) and
    ``kept`` (the base and every rule hold). Nothing is shuffled and no user function runs. Null
    and empty texts have no words and fail; repeated rows are judged alike.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measure(documents, text_col).withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
