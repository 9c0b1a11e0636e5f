"""Cluster bootstrap confidence intervals for correlations between weather and ratings.

Listings in a market share the same weather, so they are not independent observations. Whole markets
are resampled instead. Each market reduces to sufficient statistics, and a resample is their
weighted sum.

Markets are hashed into blocks of bounded size. Each resample first allocates its draws across
blocks and then, within each block's task, across that block's markets. Together, the two stages are
exactly equivalent to sampling with replacement from all markets.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
)

from lodgewind.functions.stats import snap_to_zero
from lodgewind.operators import moments
from lodgewind.operators.joins import lookup
from lodgewind.reports.correlation import (
    fill_missing_measures,
    compute_weather_score_moments,
)
from lodgewind.runtime import checkpoint, checkpoint_with_count
from lodgewind.schemas import LINEAR_MEASURES

MARKETS_PER_BLOCK = 1000
CI_QUANTILES = (0.025, 0.975)

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_MINIMA = ("min_x", "min_y")
_MAXIMA = ("max_x", "max_y")


def _market_sums(market_moments: DataFrame, pooled: DataFrame) -> DataFrame:
    """Convert each market's moments to additive sums centred on the pooled means."""
    pooled_means = pooled.selectExpr(
        "measure", "mean_x AS centre_x", "mean_y AS centre_y"
    )
    return (
        lookup(market_moments, pooled_means, ["measure"])
        .selectExpr("*", "mean_x - centre_x AS dx", "mean_y - centre_y AS dy")
        .selectExpr(
            "measure",
            "market_id",
            *_MINIMA,
            *_MAXIMA,
            "double(pairs) AS n",
            "pairs * dx AS x",
            "pairs * dy AS y",
            "sxx + pairs * dx * dx AS xx",
            "syy + pairs * dy * dy AS yy",
            "sxy + pairs * dx * dy AS xy",
        )
    )


def _draws_per_block(
    block_sizes: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Return `draws` per measure and block: an array of sample sizes, one for each resample."""

    def allocate_draws(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        sizes = blocks["count"].to_numpy()
        draws = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), num_resamples
        )
        return blocks.select(["measure", "block"]).append_column(
            "draws", pa.array(list(draws.T))
        )

    schema = "measure string, block bigint, draws array<bigint>"
    return block_sizes.groupBy("measure").applyInArrow(allocate_draws, schema)


def _resampled_blocks(
    sums: DataFrame, draws: DataFrame, seed: int, tasks: int
) -> DataFrame:
    """Compute each block's partial sums, minima and maxima for every `resample`."""

    def resample_block(markets: pa.Table, block_draws: pa.Table) -> pa.Table:
        (block,) = block_draws.to_pylist()
        markets, size = markets.sort_by("market_id"), len(markets)
        rng = np.random.default_rng([seed, block["block"] + 1])
        weights = np.array(
            [
                np.bincount(rng.integers(size, size=n), minlength=size)
                for n in block["draws"]
            ]
        )
        partials = {
            "measure": [block["measure"]] * len(weights),
            "resample": range(len(weights)),
        }
        for name in _SUMS:
            partials[name] = (weights * markets[name].to_numpy()).sum(axis=1)
        for name in _MINIMA:
            partials[name] = np.where(weights, markets[name].to_numpy(), np.inf).min(
                axis=1
            )
        for name in _MAXIMA:
            partials[name] = np.where(weights, markets[name].to_numpy(), -np.inf).max(
                axis=1
            )
        return pa.table(partials)

    # Blocks are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    grouped_sums, grouped_draws = (
        df.repartition(tasks, "measure", "block").groupBy("measure", "block")
        for df in (sums, draws)
    )
    stat_fields = ", ".join(f"{name} double" for name in (*_SUMS, *_MINIMA, *_MAXIMA))
    schema = f"measure string, resample bigint, {stat_fields}"
    return grouped_sums.cogroup(grouped_draws).applyInArrow(resample_block, schema)


def _percentile_intervals(partials: DataFrame) -> DataFrame:
    """Compute each measure's percentile interval, `bounds`, from its resampled correlations."""
    centred_sums = [
        (F.sum(a + b) - F.sum(a) * F.sum(b) / F.sum("n")).alias(f"s{a}{b}")
        for a, b in ("xx", "yy", "xy")
    ]
    return (
        partials.groupBy("measure", "resample")
        .agg(
            *centred_sums,
            *[F.min(name).alias(name) for name in _MINIMA],
            *[F.max(name).alias(name) for name in _MAXIMA],
        )
        .groupBy("measure")
        .agg(percentile(moments.pearson(), CI_QUANTILES).alias("bounds"))
    )


def correlation_intervals(
    facts: DataFrame,
    weather_days: DataFrame,
    measures: Sequence[str] = LINEAR_MEASURES,
    num_resamples: int = 2000,
    seed: int = 0,
    markets_per_block: int = MARKETS_PER_BLOCK,
) -> DataFrame:
    """Return each measure's correlation with the rating and its 95% cluster bootstrap interval."""
    market_moments, num_summaries = checkpoint_with_count(
        compute_weather_score_moments(facts, weather_days, measures).filter("pairs > 0")
    )
    # One row per measure.
    pooled = checkpoint(
        moments.merge_summaries(
            market_moments, ["measure"], count("*").alias("markets")
        )
    )

    num_blocks = max(math.ceil(num_summaries / len(measures) / markets_per_block), 1)
    block = pmod(xxhash64("market_id"), lit(num_blocks)).alias("block")
    draws = _draws_per_block(
        market_moments.groupBy("measure", block).count(), num_resamples, seed
    )
    sums = _market_sums(market_moments, broadcast(pooled)).select("*", block)
    intervals = _percentile_intervals(
        _resampled_blocks(sums, draws, seed, tasks=num_blocks * len(measures))
    )

    r = snap_to_zero(moments.pearson())
    bounds = when(r.isNotNull() & (col("markets") > 1), col("bounds"))
    report = pooled.join(intervals, "measure").select(
        "measure",
        "pairs",
        "markets",
        r.alias("r"),
        bounds[0].alias("r_low"),
        bounds[1].alias("r_high"),
    )
    return fill_missing_measures(report, measures, "pairs", "markets")
