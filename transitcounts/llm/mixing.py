"""Mix sources to target weights: shares of the tokens, tempered by an exponent."""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.llm.storage import shared_table

BLOCKS = 1024


def words(text: Column) -> Column:
    """Number of words between white space, a measure of tokens that needs no tokenizer."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _measure(totals: DataFrame, exponents: Sequence[float]) -> list[tuple[float, float]]:
    """Entropy (nats) of the weights and most passes over any source, for each exponent, in one pass."""
    share = F.col("tokens") / F.lit(totals.agg(F.sum("tokens")).first()[0])
    sums = []
    for n, exponent in enumerate(exponents):
        power = F.pow(share, F.lit(exponent))
        repeat = F.pow(share, F.lit(exponent - 1))
        sums += [
            F.sum(power).alias(f"norm{n}"),
            F.sum(power * F.log(share)).alias(f"logs{n}"),
            (F.max(repeat) / F.min(repeat)).alias(f"passes{n}"),
        ]
    row = totals.agg(*sums).first()
    return [
        (log(row[f"norm{n}"]) - exponent * row[f"logs{n}"] / row[f"norm{n}"], row[f"passes{n}"])
        for n, exponent in enumerate(exponents)
    ]


def find_exponent(totals: DataFrame, entropy: float | None = None, max_passes: float | None = None) -> float:
    """Bisect the exponent between 0 (equal weights) and 1 (natural shares).

    With `entropy`, the largest exponent whose weights are at least that even; with `max_passes`, the
    smallest one at which no source is read more than that often when every source is read once in full;
    with both, the repetition limit prevails. If a target cannot be met, the nearer end of the range is
    returned. Each pass over the totals tries 15 exponents, which is four bisections at once.
    """

    def bisect(meets_low) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(7):
            tries = [low + (high - low) * k / 16 for k in range(1, 16)]
            for tried, measured in zip(tries, _measure(totals, tries)):
                if not meets_low(*measured):
                    high = tried
                    break
                low = tried
        return low, high

    found = 1.0
    if entropy is not None:
        found = bisect(lambda evenness, _: evenness >= entropy)[0]
    if max_passes is not None:
        low, high = bisect(lambda _, passes: passes > max_passes)
        least = 0.0 if low == 0 else high
        found = max(found, least) if entropy is not None else least
    return found


def mix(
    docs: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    tokens: Column | None = None,
    entropy: float | None = None,
    max_passes: float | None = 2.0,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat or thin out documents so that sources weigh as their tempered token shares.

    A source's weight is its token share to the power of an exponent (see `find_exponent`), normalised.
    Its part of `budget` tokens is filled from permuted blocks: a hash deals the source's documents into
    up to 1024 blocks, each pass reads the blocks in a new order, and the last pass ends with the block
    that reaches the budget. Without a budget, the mixture is the smallest that reads every source in
    full, so no document is lost.

    Returns the documents' columns plus `pass` (from 1) and `place` (0 to 1, the block's place in that
    pass), which replace columns of those names; sorting by both gives the mixed order. Null is a
    source of its own. Repeated rows are used as often as they occur. Sources whose documents hold no
    tokens are read once.
    """
    tokens = words(F.col("text")) if tokens is None else tokens
    dealt = docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))).withColumn(
        "_block", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS))
    )
    blocks = shared_table(dealt.groupBy("_source", "_block").agg(F.sum(tokens).alias("tokens")))
    totals = shared_table(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    if totals.isEmpty():
        return docs.withColumn("pass", F.lit(1)).withColumn("place", F.lit(0.0))
    exponent = F.lit(find_exponent(totals, entropy, max_passes))

    weight = F.pow(F.col("tokens").cast("double"), exponent)
    norm = totals.agg(F.sum(weight).alias("all"), F.max(F.col("tokens") / weight).alias("full")).first()
    share = weight * F.lit(norm.full if budget is None else budget / norm.all)
    # The full passes, and the tokens wanted from one more; rounding must not cut a full pass short.
    budgets = totals.select(
        "_source", F.floor(share / F.col("tokens") + 1e-6).alias("full"), (share / F.col("tokens")).alias("passes"), F.col("tokens").alias("total")
    )
    order = F.xxhash64(F.lit(seed), F.col("_source"), F.col("pass"), F.col("_block"))
    within = Window.partitionBy("_source", "pass").orderBy(order, "_block")
    # Stored, so that its size is known: small tables go to the documents, and no text moves.
    uses = shared_table(
        blocks.join(budgets, "_source", "left")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("full") + 1, F.lit(1)).cast("int"))))
        .withColumn("before", F.coalesce(F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("place", F.percent_rank().over(within))
        .where("full is null or pass <= full or before < (passes - full) * total - 1e-6 * total")
        .groupBy("_source", "_block")
        .agg(F.collect_list(F.struct("pass", "place")).alias("_uses"))
    )
    return (
        dealt.drop("pass", "place").join(uses, ["_source", "_block"]).select("*", F.inline("_uses")).drop("_source", "_block", "_uses")
    )
