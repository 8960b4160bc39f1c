"""Stitch monthly search series, each normalized to its own peak, into one continuous series.

Each series is rescaled to match the previous one where they overlap, so its scale factor is a cumulative
product per keyword. To avoid skew from frequently polled keywords, the product is computed in two stages:
within each fetch-time bucket (``slot``), and then over one summary row per slot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duetlens.functions.predicates import all_not_null
from duetlens.functions.statistics import null_to_zero
from duetlens.operators.joins import null_safe_join
from duetlens.sources.scratch import materialize

_SLOT_KEY = ["keyword", "slot"]
_FETCH_ORDER = ["fetched_at", "run_id"]


def stitch(
    monthly_points: DataFrame, slot_duration: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute the mean rescaled score per keyword, chain and day. A series with no usable overlap starts a chain.

    ``slot_duration`` only controls partitioning and does not affect the result.
    """
    slot_no = F.floor(F.unix_seconds("fetched_at") / slot_duration.total_seconds())
    series = materialize(
        monthly_points.groupBy("keyword", "run_id", "attempt", "fetched_at")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("point_ts", "score"))).alias(
                "scores"
            )
        )
        .select("keyword", slot_no.alias("slot"), *_FETCH_ORDER, "scores")
    )
    local_factors = materialize(
        _with_chain_factors(_with_rescale_step(series), _SLOT_KEY, _FETCH_ORDER)
    )

    slot_summaries = local_factors.groupBy(*_SLOT_KEY).agg(
        F.max("chain_no").alias("breaks"),
        F.max_by("factor", F.struct(*_FETCH_ORDER)).alias("step"),
    )
    window = Window.partitionBy("keyword").orderBy("slot")
    slot_offsets = _with_chain_factors(slot_summaries, ["keyword"], ["slot"]).select(
        *_SLOT_KEY,
        F.lag("chain_no").over(window).alias("chains_before"),
        F.lag("factor").over(window).alias("inherited"),
    )
    # Series before a slot's first break continue the previous slot's chain and inherit its factor.
    factor = F.when(F.col("chain_no") == 0, F.col("inherited")).otherwise(1.0) * F.col(
        "factor"
    )
    return (
        null_safe_join(local_factors, slot_offsets, _SLOT_KEY)
        .select(
            "keyword",
            (null_to_zero("chains_before") + F.col("chain_no"))
            .cast("int")
            .alias("chain_no"),
            factor.alias("factor"),
            F.explode("scores").alias("point_ts", "score"),
        )
        .groupBy("keyword", "chain_no", "point_ts")
        .agg(
            F.count("*").alias("series_count"),
            F.avg(F.col("score") * F.col("factor")).alias("stitched_score"),
        )
    )


def _with_rescale_step(series: DataFrame) -> DataFrame:
    """Add ``step``, the ratio that rescales a series to its predecessor, and set ``breaks`` to 1 if none exists."""
    # Copy each slot's last series into the keyword's next slot so that lag() works across slot boundaries.
    boundary_rows = (
        series.groupBy(*_SLOT_KEY)
        .agg(
            F.max_by(F.struct(*_FETCH_ORDER, "scores"), F.struct(*_FETCH_ORDER)).alias(
                "last"
            )
        )
        .withColumn(
            "slot", F.lead("slot").over(Window.partitionBy("keyword").orderBy("slot"))
        )
        .filter(all_not_null("slot"))
        .select(*_SLOT_KEY, "last.*", F.lit(True).alias("is_lent"))
    )
    return (
        series.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            "earlier",
            F.lag("scores").over(Window.partitionBy(*_SLOT_KEY).orderBy(*_FETCH_ORDER)),
        )
        .filter(F.col("is_lent").isNull())
        .select(*series.columns, _overlap_ratio("earlier", "scores").alias("step"))
        .withColumns(
            {
                "breaks": F.col("step").isNull().cast("int"),
                "step": F.coalesce("step", F.lit(1.0)),
            }
        )
    )


def _overlap_ratio(prev_col: str, curr_col: str) -> Column:
    """Return the ratio of two series' score sums over their overlapping days, or null if either sum is 0."""
    overlap = F.map_zip_with(
        prev_col,
        curr_col,
        lambda _, a, b: F.when(a.isNotNull() & b.isNotNull(), F.array(a, b)),
    )
    return F.aggregate(
        F.array_compact(F.map_values(overlap)),
        F.lit([0, 0]).cast("array<bigint>"),
        lambda sums, pair: F.array(sums[0] + pair[0], sums[1] + pair[1]),
        lambda sums: F.when(sums[0] != 0, F.try_divide(sums[0], sums[1])),
    )


def _with_chain_factors(
    steps: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Add ``chain_no``, the running sum of ``breaks``, and ``factor``, the chain's running product of steps."""
    chains = steps.withColumn(
        "chain_no", F.sum("breaks").over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return chains.withColumn(
        "factor",
        F.product("step").over(
            Window.partitionBy(*keys, "chain_no").orderBy(*order_by)
        ),
    )
