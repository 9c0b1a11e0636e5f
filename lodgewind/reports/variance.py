"""Variance decomposition of review scores by location, listing and time."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    lit,
    try_divide,
    var_pop,
    when,
)

from lodgewind.functions.stats import snap_to_zero
from lodgewind.operators.columns import explode_labelled_rows, literal_table
from lodgewind.schemas import NEIGHBOURHOOD, SCORES

# Rollup grouping IDs, from the grand total down to individual listings.
_GROUPING_IDS = (0b111, 0b011, 0b001, 0b000)
_SHARE_COLUMNS = ("market_share", "neighbourhood_share", "listing_share", "time_share")


def decompose_variance(facts: DataFrame, scores: Sequence[str] = SCORES) -> DataFrame:
    """Decompose each score's variance into market, neighbourhood, listing and time components.

    Each level's component is the reduction in within-group sum of squares from its parent level.
    A single rollup computes all levels, which avoids joining group means back to the facts.
    """
    agg_funcs = {"count": count, "variance": var_pop, "least": F.min, "greatest": F.max}
    group_stats = facts.rollup("market_id", NEIGHBOURHOOD, "listing_id").agg(
        grouping_id().alias("level"),
        *[
            agg_func(s).alias(f"{name}_{s}")
            for s in scores
            for name, agg_func in agg_funcs.items()
        ],
    )
    by_score = {
        score: {name: col(f"{name}_{score}") for name in agg_funcs} for score in scores
    }
    sums_of_squares = [
        expr(f"sum(count * variance) FILTER (WHERE level = {level})")
        for level in _GROUPING_IDS
    ]
    has_variance = F.min("least") < F.max("greatest")
    observations = F.max("count")
    components = [
        parent - child for parent, child in pairwise([*sums_of_squares, lit(0)])
    ]
    shares = [
        when(has_variance, snap_to_zero(try_divide(c, sums_of_squares[0])))
        for c in components
    ]
    report = (
        group_stats.select("level", explode_labelled_rows("score", by_score))
        .filter("count > 0")
        .groupBy("score")
        .agg(
            observations.alias("observations"),
            when(has_variance, sums_of_squares[0] / observations)
            .otherwise(0.0)
            .alias("variance"),
            *[
                share.alias(name)
                for share, name in zip(shares, _SHARE_COLUMNS, strict=True)
            ],
        )
    )
    all_scores = literal_table(facts.sparkSession, zip(scores), "score string")
    return all_scores.join(report, "score", "left").fillna(0, ["observations"])
