"""Mix sources to target weights by temperature, with native Spark operations only.

The weight of a source is its share of all tokens raised to an exponent between 0 and 1, and
normalised: 1 keeps the natural shares, 0 makes the sources equal. The exponent is bisected until
the mix reaches a target entropy or a limit on repetition. Each source then gets its part of the
token budget as whole passes over its documents and one partial pass.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from smogcast.session import materialize

BLOCKS = 4096  # blocks of a source's permutation; a partial pass ends inside one of them
STEPS = 30


def token_count(text: Column) -> Column:
    """About how many tokens a text has: a quarter of its bytes, and 1 at least."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long") + 1


def _place(id_col: str, text_col: str, turn: Column, seed: int) -> Column:
    """A document's place in the permutation of one pass, between 0 and 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, F.col(id_col), F.octet_length(text_col)), 2)


def source_weights(totals: DataFrame, budget: int, min_entropy: float | None, max_repeats: float | None) -> DataFrame:
    """``(source, tokens, weight, repeats)`` at the largest exponent that meets the target.

    ``min_entropy`` is a share of the highest possible entropy, from 0 to 1; ``max_repeats`` bounds
    how often a source is repeated, and wins if both are given and conflict.
    """
    summed = totals.agg(F.sum("tokens"), F.count("*")).first()
    whole, sources = summed[0] or 0, summed[1]
    share = F.col("tokens") / F.lit(float(whole or 1))

    def mix(exponent: float) -> tuple[float, float, float]:
        """The normaliser, the relative entropy and the highest repetition at an exponent."""
        p = F.pow(share, F.lit(exponent))
        z, plogp, top = totals.agg(F.sum(p), F.sum(p * F.log(p)), F.max(p / F.col("tokens"))).first()
        entropy = (log(z) - plogp / z) / log(sources) if sources > 1 else 1.0
        return z, entropy, top / z * budget

    def bisect(holds_low: bool, holds) -> float:
        """The exponent at which ``holds`` changes; ``holds_low`` tells that it is true at 0."""
        low, high = 0.0, 1.0
        if not sources or holds(mix(1.0 if holds_low else 0.0)):
            return 1.0 if holds_low else 0.0
        for _ in range(STEPS):
            middle = (low + high) / 2
            if holds(mix(middle)) == holds_low:
                low = middle
            else:
                high = middle
        return low if holds_low else high

    exponent = 1.0
    if min_entropy is not None:
        exponent = bisect(True, lambda m: m[1] >= min_entropy)
    if max_repeats is not None:
        exponent = max(exponent, bisect(False, lambda m: m[2] <= max_repeats))
    normaliser = mix(exponent)[0] if sources else 1.0
    weight = F.pow(share, F.lit(exponent)) / F.lit(normaliser)
    repeats = F.round(weight * float(budget) / F.col("tokens"), 9)  # so that a whole pass isn't short by a rounding error
    return totals.withColumn("weight", weight).withColumn("repeats", repeats)


def mix_sources(documents: DataFrame, min_entropy: float | None = 0.95, max_repeats: float | None = 4.0,
                budget_tokens: int | None = None, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The documents as often as their source's weight asks for, in a random order.

    Adds, or replaces, ``mix_pass`` (from 0; how often the document came before), ``mix_order`` (sorting by it
    gives the mixed stream, in which every long enough stretch has the target shares) and
    ``mix_weight`` (that of the source). The budget is the size of the input unless given.

    Each source takes its documents in a permutation per pass. The partial last pass ends where the
    source's budget does, within one document. To find that place, tokens are summed by blocks of
    the permutation, and only the block where the budget ends is looked at row by row, so no task
    ever holds a whole source and texts are not shuffled.

    A null source is a source of its own. Null and empty texts count as one token. Repeated rows
    fall on the same place and are kept or left together. An empty table gives an empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null"))
    sized = materialize(documents.select(source.alias("_source"), token_count(F.col(text_col)).alias("_tokens"),
                                         F.col(id_col).alias("_id"), F.octet_length(text_col).alias("_bytes")), "mix-sizes")
    totals = materialize(sized.groupBy("_source").agg(F.sum("_tokens").alias("tokens")), "mix-totals")
    budget = budget_tokens if budget_tokens is not None else totals.agg(F.sum("tokens")).first()[0] or 0
    weights = source_weights(totals, budget, min_entropy, max_repeats)
    plan = weights.select("_source", "weight", F.floor("repeats").alias("full"),
                          ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("rest"))
    plan = materialize(plan, "mix-plan")

    width = (1 << 62) // BLOCKS
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("full"), F.col("_id"), F.col("_bytes")), 2)
    placed = (sized.join(plan, "_source").withColumn("place", place)
              .withColumn("block", F.expr(f"place div {width}")))
    blocks = placed.groupBy("_source", "block").agg(F.sum("_tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = F.sum("tokens").over(Window.partitionBy("_source").orderBy("block"))
    last = (blocks.withColumn("before", upto - F.col("tokens"))
            .where("before <= rest and before + tokens > rest").select("_source", "block", "before"))
    within = F.sum("_tokens").over(Window.partitionBy("_source").orderBy("place"))
    ends = (placed.join(last, ["_source", "block"]).withColumn("upto", F.col("before") + within)
            .where("upto > rest").groupBy("_source").agg(F.min("place").alias("end")))
    plan = materialize(plan.join(ends, "_source", "left").select(
        "_source", "weight", "full", F.coalesce("end", F.lit(1 << 62)).alias("end")), "mix-ends")

    # The documents' own columns stay in a struct, whatever their names.
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), source.alias("_source"))
    id_, text = f"row.{id_col}", f"row.{text_col}"
    times = F.col("full") + (_place(id_, text, F.col("full"), seed) < F.col("end")).cast("long")
    mixed = (rows.join(plan, "_source").withColumn("times", times).where("times > 0")
             .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), (F.col("times") - 1).cast("int")))))
    order = _place(id_, text, F.col("mix_pass"), seed + 1)
    own = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in ("mix_pass", "mix_order", "mix_weight")]
    return mixed.select(*own, "mix_pass", order.alias("mix_order"), F.col("weight").alias("mix_weight"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The mixed documents sorted by ``mix_order`` across all partitions.

    The order is spread evenly over its range, so equal ranges make equal partitions and no sample
    of the rows is needed to find them.
    """
    parts = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("mix_order") / F.lit(float(1 << 62)) * parts).cast("int")
    return mixed.repartitionById(parts, F.least(part, F.lit(parts - 1))).sortWithinPartitions("mix_order")
