"""Estimate market-wide day effects, controlling for which pairings were polled on each day.

The model is ``ln(view_gain) = pairing effect + day effect``. The pairing fixed effects are absorbed by centring
each pairing's log gains, which leaves normal equations with one unknown per tracked day. Executors aggregate them in
a single pass, so the system solved on the driver scales with the number of days, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def market_day_effects(daily_gains: DataFrame) -> DataFrame:
    """Estimate each day's ``day_factor`` by least squares from positive one-day gains. The baseline is 1.

    Days not linked by a chain of pairings are not comparable, so each connected component is centred separately.
    """
    entries = _build_normal_equations(
        daily_gains.where((F.col("gap_days") == 1) & (F.col("view_gain") > 0))
    ).toPandas()
    days = entries[entries["day"] == entries["other_day"]].sort_values("day")
    get_day_indices = pd.Index(days["day"]).get_indexer

    coupling = np.zeros((len(days), len(days)))
    coupling[get_day_indices(entries["day"]), get_day_indices(entries["other_day"])] = (
        entries["coupling"]
    )
    effects = _solve_centred(
        np.diag(days["pairings"].to_numpy(float)) - coupling,
        days["excess"].to_numpy(float),
    )

    result_columns = {
        "snapshot_date": pa.array(days["day"].to_numpy("int32")).cast(pa.date32()),
        "pairing_count": days["pairings"].to_numpy("int64"),
        "day_factor": np.exp(effects),
    }
    return daily_gains.sparkSession.createDataFrame(pa.table(result_columns))


def _build_normal_equations(gains: DataFrame) -> DataFrame:
    """Return the non-zero entries of the day-by-day matrix, with row counts and centred sums on the diagonal."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["days"].map(len).to_numpy()
            pairing_idx = np.repeat(np.arange(len(batch)), lengths)
            days, day_idx = np.unique(
                np.concatenate(batch["days"].to_numpy()), return_inverse=True
            )
            log_gains = np.concatenate(batch["logs"].to_numpy())
            centred_sums = np.bincount(
                day_idx,
                log_gains
                - (np.bincount(pairing_idx, log_gains) / lengths)[pairing_idx],
            )

            observed = np.zeros((len(batch), len(days)))
            observed[pairing_idx, day_idx] = 1
            coupling = observed.T @ (observed / lengths[:, None])
            row, column = coupling.nonzero()
            yield pd.DataFrame(
                {
                    "day": days[row],
                    "other_day": days[column],
                    "coupling": coupling[row, column],
                    "pairings": np.bincount(day_idx)[row] * (row == column),
                    "excess": centred_sums[row] * (row == column),
                }
            )

    points = F.collect_list(
        F.struct(
            F.unix_date("snapshot_date").alias("day"), F.log("view_gain").alias("log")
        )
    )
    return (
        gains.groupBy("pairing_id")
        .agg(points["day"].alias("days"), points["log"].alias("logs"))
        .drop("pairing_id")
        .mapInPandas(
            compute_partial_sums,
            "day int, other_day int, coupling double, pairings bigint, excess double",
        )
        .groupBy("day", "other_day")
        .agg(*(F.sum(name).alias(name) for name in ("coupling", "pairings", "excess")))
    )


def _solve_centred(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a system identified only up to a constant per connected component, constraining each to mean 0."""
    components = _find_connected_components(matrix)
    return (
        np.linalg.pinv(matrix + (components[:, None] == components), hermitian=True)
        @ rhs
    )


def _find_connected_components(matrix: np.ndarray) -> np.ndarray:
    """Label each day with the lowest day index in its connected component, treating non-zero entries as edges."""
    size = len(matrix)
    adjacency = (matrix != 0) | np.eye(size, dtype=bool)
    component_ids = np.arange(size)
    while True:
        min_neighbour_ids = np.where(adjacency, component_ids, size).min(
            axis=1, initial=size
        )
        if np.array_equal(min_neighbour_ids, component_ids):
            return component_ids
        component_ids = min_neighbour_ids[min_neighbour_ids]
