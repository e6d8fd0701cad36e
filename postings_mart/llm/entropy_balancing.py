"""Compute sampling rates that meet word targets with minimal change to the corpus distribution (Hainmueller, 2012).

The input is a table of word counts per source and band. Minimizing the relative entropy of the reweighted counts
gives rates of the form min(cap, exp(source level + band tilt)), where the levels and tilts minimize a convex
dual objective. Source targets are hard constraints. Each band's current share is a soft constraint with a
quadratic penalty, since the cap can make it infeasible to satisfy both.

The number of sources is unbounded, so their levels are never collected to the driver: given the tilts, each task
solves for the levels of its own sources and returns partial sums for the reduced gradient and Hessian. Each Newton
step on the tilts runs one Spark job over one row per source.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postings_mart.llm.common.tasks import Columns, map_batches

NUM_BANDS = 32
# Allowed relative deviation from a band's target share, per unit of tilt.
SLACK = 0.05
TOLERANCE = 1e-4
MAX_STEPS = 60
MAX_STEP_SIZE = 2.0


def _extract_words_and_targets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        batch["words"].flatten().to_numpy().reshape(-1, NUM_BANDS).astype(float),
        batch["target"].to_numpy(),
    )


def _uncapped_rates(
    word_counts: np.ndarray, targets: np.ndarray, tilts: np.ndarray, cap: float
) -> np.ndarray:
    """Solve for the levels that meet the targets and return exp(level + tilt) per source and band.

    A source's sampled word count is concave and piecewise linear in exp(level). Starting from 0, each Newton step
    therefore either reaches the target or caps one more band.
    """
    factors = np.exp(tilts)
    scale = np.zeros((len(word_counts), 1))
    for _ in range(NUM_BANDS + 1):
        rates = scale * factors
        residual = targets - (word_counts * np.minimum(rates, cap)).sum(axis=1)
        slope = (word_counts * factors * (rates < cap)).sum(axis=1)
        scale[:, 0] += np.divide(
            residual,
            slope,
            out=np.zeros(len(word_counts)),
            where=(slope > 0) & (residual > 0),
        )
    return scale * factors


def _dual_terms(
    batches: Iterator[pa.RecordBatch], tilts: np.ndarray, cap: float
) -> Iterator[Columns]:
    """Yield a task's partial sums: dual objective, input and sampled word counts per band, and reduced Hessian."""
    objective = 0.0
    input_totals = np.zeros(NUM_BANDS)
    sampled_totals = np.zeros(NUM_BANDS)
    hessian = np.zeros((NUM_BANDS, NUM_BANDS))
    for word_counts, targets in map(_extract_words_and_targets, batches):
        input_totals += word_counts.sum(axis=0)
        word_counts = word_counts[targets > 0]
        targets = targets[targets > 0]
        rates = _uncapped_rates(word_counts, targets, tilts, cap)
        sampled = word_counts * np.minimum(rates, cap)
        below_cap = word_counts * rates * (rates < cap)
        cap_correction = word_counts * cap * np.log(np.maximum(rates / cap, 1))
        levels = np.log(rates[:, 0]) - tilts[0]
        shares = below_cap / np.maximum(
            below_cap.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        objective += sampled.sum() + cap_correction.sum() - levels @ targets
        sampled_totals += sampled.sum(axis=0)
        hessian += np.diag(below_cap.sum(axis=0)) - below_cap.T @ shares
    yield {
        "value": [objective],
        "held": [input_totals],
        "taken": [sampled_totals],
        "curvature": [hessian.reshape(-1)],
    }


@dataclass(frozen=True)
class _DualState:
    """Dual objective value, Newton step and maximum absolute relative gradient at a given set of tilts."""

    value: float
    step: np.ndarray
    error: float


def _evaluate_dual(sources: DataFrame, tilts: np.ndarray, cap: float) -> _DualState:
    schema = (
        "value double, held array<double>, taken array<double>, curvature array<double>"
    )
    partial_sums = map_batches(
        sources, partial(_dual_terms, tilts=tilts, cap=cap), schema
    ).toArrow()
    objective, input_totals, sampled_totals, hessian = (
        np.sum(column.to_pylist(), axis=0) for column in partial_sums.columns
    )
    if not np.any(sampled_totals):
        return _DualState(0.0, np.zeros(NUM_BANDS), 0.0)
    band_targets = input_totals * sampled_totals.sum() / input_totals.sum()
    gradient = sampled_totals - band_targets + SLACK * band_targets * tilts
    scale = np.where(input_totals > 0, band_targets, 1)
    step = -np.linalg.solve(
        hessian.reshape(NUM_BANDS, NUM_BANDS) + np.diag(SLACK * scale), gradient
    )
    return _DualState(
        objective - band_targets @ (tilts - SLACK * tilts**2 / 2),
        step,
        np.abs(gradient / scale).max(),
    )


def solve_tilts(sources: DataFrame, cap: float) -> np.ndarray:
    """Solve for the tilts with damped Newton iterations, halving and retrying any step that increases the dual."""
    tilts, damping = np.zeros(NUM_BANDS), 1.0
    current = _evaluate_dual(sources, tilts, cap)
    for _ in range(MAX_STEPS):
        if current.error < TOLERANCE:
            break
        step = (
            current.step * damping * min(1, MAX_STEP_SIZE / np.abs(current.step).max())
        )
        candidate = _evaluate_dual(sources, tilts + step, cap)
        if candidate.value <= current.value:
            tilts = tilts + step
            current = candidate
            damping = 1.0
        else:
            damping /= 2
    return tilts


def add_balanced_rates(sources: DataFrame, cap: float) -> DataFrame:
    """Add a `rates` column with one sampling rate per band.

    `sources` must be materialized and have one row per source with `target` and `words`, an array of `NUM_BANDS`
    counts. No target may exceed `cap` times its source's word count. Targets are met even if the tilts have not
    converged.
    """
    tilts = solve_tilts(sources.select("target", "words"), cap)

    def add_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rates = np.minimum(
                _uncapped_rates(*_extract_words_and_targets(batch), tilts, cap), cap
            )
            yield dict(zip(batch.column_names, batch.columns)) | {"rates": list(rates)}

    return map_batches(
        sources, add_rates, f"{sources.schema.toDDL()}, rates array<double>"
    )
