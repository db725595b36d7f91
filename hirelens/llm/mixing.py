"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources equal) and 1 (as they are). The exponent is bisected until the mixture
reaches a target entropy, or until no source is repeated more often than a
limit. The weights then become token budgets: a source gives as many passes over
its documents as its budget holds, each pass in another random order and the
last one cut at the budget. All sources spread their budget evenly over blocks
of equal size, so every block has the target weights.

Without a total budget, the smallest is taken that uses every document, so no
document is lost. Tokens are estimated as a quarter of the text's bytes, at
least one. A null source is a source of its own, null texts are empty, rows that
repeat are separate documents, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table, running_total, text_key, written

MAX_PASSES = 2.0
BLOCK_TOKENS = 500_000
ROWS_PER_BIN = 1024
TRIES_PER_JOB = 15  # exponents tried at once: four bisections
EXPONENT_JOBS = 6

PLAN_SCHEMA = "doc_id long, text_key long, source string, pass int, block long, position long, n_tokens long"


def token_estimate(text: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _bisect(sources: DataFrame, reached: Callable[[float], Column]) -> float:
    """The largest exponent, to within 2**-24, at which ``reached(exponent)``, an aggregate over ``sources``, is true.

    ``reached`` holds at 0 and fails from some exponent on, or holds everywhere.
    """
    low, high = 0.0, 1.0
    for _ in range(EXPONENT_JOBS):
        step = (high - low) / (TRIES_PER_JOB + 1)
        tries = [low + step * (k + 1) for k in range(TRIES_PER_JOB)] + [high]
        row = sources.agg(*(reached(x).alias(f"t{k}") for k, x in enumerate(tries))).first()
        held = [x for x, ok in zip(tries, row) if ok]
        if held and held[-1] == high:
            return high
        low = held[-1] if held else low
        high = low + step
    return low


def _power(exponent: float) -> Column:
    return F.exp(F.lit(exponent) * F.log("tokens"))


def exponent_for_entropy(sources: DataFrame, entropy_share: float) -> float:
    """The exponent at which the weights' entropy is ``entropy_share`` of that of equal weights."""

    def reached(x: float) -> Column:
        weight = F.sum(_power(x))
        entropy = F.log(weight) - F.lit(x) * F.sum(_power(x) * F.log("tokens")) / weight
        return entropy >= F.lit(entropy_share) * F.log(F.count(F.lit(1)))

    return _bisect(sources, reached)


def exponent_for_passes(sources: DataFrame, max_passes: float) -> float:
    """The smallest exponent at which no source is passed more than ``max_passes`` times as often as another."""

    def exceeded(x: float) -> Column:
        return F.max(_power(x - 1)) / F.min(_power(x - 1)) > F.lit(max_passes)

    if not sources.agg(exceeded(0.0)).first()[0]:  # also for an empty table
        return 0.0
    return min(1.0, _bisect(sources, exceeded) + 2.0**-23)


def plan_mix(docs: DataFrame, max_passes: float = MAX_PASSES, entropy_share: float | None = None, budget: int | None = None) -> DataFrame:
    """One row per use of a row of ``docs``: doc_id, text_key, source, pass, block, position, n_tokens.

    ``entropy_share`` takes the place of ``max_passes``; ``budget`` is the
    mixture's size in tokens, which may then use some documents not at all.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_key().alias("text_key"),
        F.col("source").cast("string").alias("source"),
        token_estimate(F.col("text")).alias("n_tokens"),
        F.monotonically_increasing_id().alias("row_id"),  # tells repeated rows apart
    )
    rows = written(rows, "mix_rows")
    sources = written(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "mix_sources")
    n_rows = rows.count()
    exponent = exponent_for_passes(sources, max_passes) if entropy_share is None else exponent_for_entropy(sources, entropy_share)
    weight, least = sources.agg(F.sum(_power(exponent)), F.min(_power(exponent - 1))).first()
    if weight is None:
        return docs.sparkSession.createDataFrame([], PLAN_SCHEMA)
    passes = 1 / least if budget is None else budget / weight
    quota = F.round(F.col("tokens") * (_power(exponent - 1) * F.lit(passes))).cast("long")
    share = sources.select(F.col("source").alias("of"), "tokens", quota.alias("quota")).where("quota > 0")
    blocks = max(1, round(passes * weight / BLOCK_TOKENS))

    uses = rows.join(share, rows["source"].eqNullSafe(share["of"])).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("tokens")).cast("int") - 1))
    )
    draw = F.xxhash64("pass", "doc_id", "text_key", "row_id")
    bins = max(1, n_rows // ROWS_PER_BIN)
    uses = uses.select("*", draw.alias("draw"), F.pmod(F.xxhash64(draw), F.lit(bins)).alias("bin")).withColumn(
        "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    uses = written(uses, "mix_uses")
    starts = running_total(uses.groupBy("source", "pass", "bin").agg(F.sum("n_tokens").alias("in_bin")), ["source", "pass"], "bin", "in_bin", "bin_start")
    earlier = Window.partitionBy("source", "pass", "bin").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    at = F.col("pass") * F.col("tokens") + F.col("bin_start") + F.col("inside")
    placed = uses.withColumn("inside", inside).join(written(starts, "mix_bins"), ["source", "pass", "bin"]).withColumn("at", at)
    placed = placed.where("at < quota").withColumn("block", F.floor(F.col("at") / F.col("quota") * blocks))
    order = F.row_number().over(Window.partitionBy("block").orderBy("draw", "doc_id")) - 1
    source = F.when(F.col("source") != "", F.substr("source", F.lit(2))).alias("source")
    return placed.select("doc_id", "text_key", source, "pass", "block", order.cast("long").alias("position"), "n_tokens")


def mix_rows(docs: DataFrame, max_passes: float = MAX_PASSES) -> DataFrame:
    """``docs`` used as planned; each block lies in one partition, in its order.

    Rows that repeat doc_id, text and source are each used, all with the other
    columns of one of them.
    """
    plan = written(plan_mix(docs, max_passes), "mix_plan")
    key = ["doc_id", "text_key", "source"]
    repeated = written(plan.where("pass = 0").groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "mix_repeated")

    def same(other: DataFrame) -> Column:
        return (
            docs["doc_id"].eqNullSafe(other["doc_id"])
            & (text_key(docs["text"]) == other["text_key"])
            & docs["source"].eqNullSafe(other["source"])
        )

    once = docs.join(repeated, same(repeated), "left_anti")
    one_each = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text", "source"])
    docs = once.unionByName(one_each)
    used = docs.join(plan, same(plan)).repartition(plan["block"]).sortWithinPartitions(plan["block"], plan["position"])
    return used.select(*(docs[c] for c in docs.columns))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Where each document stands in a mixture in which no source is seen more than twice as often as another."""
    return plan_mix(read_table(spark, root, "documents")).drop("text_key")
