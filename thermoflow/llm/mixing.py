"""Mixing sources to target weights: temperature weights, drawn as permuted blocks within a budget."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from thermoflow.session import read_table

from .common import stored

_CUTS = 32


def token_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def temperature(sources: DataFrame, max_repeats: float, entropy: float | None = None) -> float:
    """The exponent between 0 (all sources alike) and 1 (as they are) for `sources(tokens)`.

    Weights are token shares to this power, made to sum to 1. With `entropy` (in nats), the weights
    come as near to it as an exponent can bring them. The exponent is then raised
    as far as needed to keep repetition, relative to the largest source, within
    `max_repeats`. Both measures are monotone in the exponent, so the search narrows its
    interval; each pass tries many exponents in one aggregation over the sources.
    """
    filled = sources.where("tokens > 0")
    most = filled.agg(F.max("tokens")).first()[0]
    if most is None:
        return 1.0
    share = F.col("tokens") / F.lit(float(most))

    def measures(exponents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = [f(a) for a in exponents.tolist() for f in (lambda a: F.sum(F.pow(share, F.lit(a))), lambda a: F.sum(F.pow(share, F.lit(a)) * F.log(share)), lambda a: F.max(F.pow(share, F.lit(a - 1))))]
        z, zlog, repeats = np.array(filled.agg(*[c.alias(str(i)) for i, c in enumerate(sums)]).first(), float).reshape(-1, 3).T
        return np.log(z) - exponents * zlog / z, repeats

    def lowest(met: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> float:
        low, high = 0.0, 1.0
        while high - low > 1e-6:
            tried = np.linspace(low, high, _CUTS + 1)
            good = met(*measures(tried))
            first = int(np.argmax(good)) if good.any() else _CUTS
            low, high = tried[max(first - 1, 0)], tried[first]
            if not first:
                break
        return float(high)

    exponent = lowest(lambda _, repeats: repeats <= max_repeats * (1 + 1e-12))
    return exponent if entropy is None else max(exponent, lowest(lambda h, _: h <= entropy))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_repeats: float = 2.0,
          entropy: float | None = None, budget_tokens: float | None = None, block_tokens: int = 1_000_000, seed: int = 1) -> DataFrame:
    """`docs` drawn so that each source has its temperature weight (see `temperature`).

    Returns the columns of `docs` and `_weight`, `_epoch` (0 for the first reading of a source) and
    `_at` (from 0 to 1), which replace columns of these names. Read in order of `_at`, any stretch of the result is mixed by weight.
    Without a budget, the largest source is read once and all others at least once, so no
    document is lost. A budget in tokens scales all sources alike. Each source is cut into blocks of
    documents by hash; every epoch reads the blocks in another order and the last one stops where
    the source's budget ends, to within one document. Null is a source of its own; sources without words
    are read once. Repeated rows are drawn alike. An empty table gives an empty result.
    """
    key = F.concat(F.when(F.col(source_col).isNull(), "-").otherwise("+"), F.coalesce(F.col(source_col).cast("string"), F.lit("")))
    rank = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = stored(docs.select(key.alias("key"), rank.alias("rank"), token_count(text_col).alias("n")), "sizes")
    sources = _repeats(stored(sized.groupBy("key").agg(F.sum("n").alias("tokens")), "sources"), max_repeats, entropy, budget_tokens)
    sources = sources.withColumn("blocks", F.ceil((F.col("tokens") + 1) / block_tokens))

    block = F.pmod(F.xxhash64("rank"), F.col("blocks"))
    in_blocks = sized.join(sources.select("key", "blocks"), "key").select("key", block.alias("block"), "rank", "n")
    epochs = sources.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats"), F.lit(1)).cast("int") - 1)))
    budget = (F.least(F.lit(1.0), F.col("repeats") - F.col("epoch")) * F.col("tokens")).cast("long")
    before = Window.partitionBy("key", "epoch").orderBy(F.xxhash64("epoch", "key", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(in_blocks.groupBy("key", "block").agg(F.sum("n").alias("size")).join(epochs, "key")
                  .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
                  .withColumn("left", budget - F.col("before")).where("left > 0 or tokens = 0"), "plan")

    within = Window.partitionBy("key", "block", "epoch").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    ends = (in_blocks.join(plan.where("size > left").select("key", "block", "epoch", "left"), ["key", "block"])
            .withColumn("read", F.coalesce(F.sum("n").over(within), F.lit(0))).where("read < left")
            .groupBy("key", "block", "epoch").agg(F.max("rank").alias("last")))
    position = F.least((F.col("epoch") + F.col("before") / F.greatest("tokens", F.lit(1))) / F.col("repeats"), F.lit(1.0))
    readings = plan.join(ends, ["key", "block", "epoch"], "left").select(
        F.col("key").alias("_key"), F.col("block").alias("_block"), F.col("epoch").alias("_epoch"), F.col("weight").alias("_weight"),
        position.alias("_at"), F.coalesce("last", F.lit((1 << 63) - 1)).alias("_last"))

    placed = (docs.select(F.struct(*docs.columns).alias("row"), key.alias("_key"), rank.alias("_rank"))
              .join(sources.select(F.col("key").alias("_key"), "blocks"), "_key").withColumn("_block", F.pmod(F.xxhash64("_rank"), F.col("blocks"))))
    added = ["_weight", "_epoch", "_at"]
    return placed.join(readings, ["_key", "_block"]).where("_rank <= _last").select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def _repeats(sources: DataFrame, max_repeats: float, entropy: float | None, budget_tokens: float | None) -> DataFrame:
    """Each source's weight, and how often it is read."""
    exponent = temperature(sources, max_repeats, entropy)
    most = float(sources.agg(F.max("tokens")).first()[0] or 1)
    often = F.when(F.col("tokens") > 0, F.pow(F.lit(most) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    total = sources.agg(F.sum(F.col("tokens") * often)).first()[0] or 1.0
    scale = 1.0 if budget_tokens is None else budget_tokens / total
    return sources.withColumns({"weight": F.col("tokens") * often / total, "repeats": F.when(F.col("tokens") > 0, often * scale).otherwise(1.0)})


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which to read all documents so that no source is read over twice and small ones count more."""
    found = mixed(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return found.select("doc_id", "source", F.col("_weight").alias("weight"), F.col("_epoch").alias("epoch"), F.col("_at").alias("at"))
