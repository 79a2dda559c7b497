"""Resample a corpus to target domain weights, given probabilistic domain assignments.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``r`` contributes ``r * n * p``
expected tokens to the domains. The rates are fitted by projected gradient descent to minimise the
squared error between the per-domain totals and their targets.

All rates start at 1 and each update is a linear function of the posteriors. Every rate can thus be
recomputed from the small step vectors alone, so no iteration persists or shuffles documents.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
)

from lotline.llm.frames import deterministic_uniform, make_unique_column_name
from lotline.llm.workers import prepare_workers

# Each pass tries all these step sizes. With the scaling used, size 1 never increases the loss.
_STEP_SIZES = 2.0 ** np.arange(8)

# The default token budget uses at most this fraction of any domain's maximum achievable tokens.
_HEADROOM = 0.9


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts for each domain."""

    steps: tuple[np.ndarray, ...]
    max_rate: float
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def with_rates(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Add the sampling ``rate`` and ``copies``, its unbiased stochastic rounding.

        Rounding is determined by a hash of ``doc_id``. Null posteriors keep the initial rate.
        """
        prepare_workers(documents.sparkSession)
        steps, max_rate = self.steps, self.max_rate

        @arrow_udf("double")
        def rate_udf(posteriors: pa.Array) -> pa.Array:
            n_domains = len(steps[0]) if steps else 0
            return pa.array(
                _compute_sampling_rates(
                    _to_matrix(posteriors, n_domains), steps, max_rate
                )
            )

        copies = floor(col("rate") + deterministic_uniform(lit(seed), "doc_id")).cast(
            "int"
        )
        return documents.withColumn("rate", rate_udf("posteriors")).withColumn(
            "copies", copies
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Replicate each row ``copies`` times, preserving all columns."""
        copy_col = make_unique_column_name(documents, "copy")
        repeats = explode(array_repeat(lit(0), col("copies")))
        return (
            self.with_rates(documents, seed)
            .withColumn(copy_col, repeats)
            .drop(copy_col)
        )


def fit_mixture(
    documents: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_passes: int = 40,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] from ``n_tokens`` and ``posteriors`` over ``domains``.

    ``weights`` allocates ``total_tokens`` across the non-empty domains it lists; other domains are
    unconstrained. The total defaults to the token count of those domains, reduced if the scarcest
    could not meet its target. Fitting stops when every domain is within
    ``tolerance * total_tokens`` of its target, or when the loss plateaus on infeasible targets.

    Each pass scans both columns, so ``documents`` should be materialised. Rows with a null in
    either are ignored and duplicate rows each count. Without rows or targets, no rate is updated.
    """
    if max_rate <= 0 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "weights must not be negative, and the highest rate must be positive"
        )
    prepare_workers(documents.sparkSession)
    documents = documents.select(
        coalesce("n_tokens", lit(0)).alias("n_tokens"), "posteriors"
    )
    if not domains:
        return Mixture((), max_rate, {}, {})

    expected = _compute_expected_tokens(
        documents, [], np.zeros((1, len(domains))), max_rate
    )[0]
    available = expected / min(1.0, max_rate)
    has_target = np.array([domain in weights for domain in domains]) & (available > 0)
    shares = np.array([weights.get(domain, 0.0) for domain in domains]) * has_target
    shares = shares / (shares.sum() or 1.0)
    if total_tokens is None:
        feasible_totals = (
            _HEADROOM * max_rate * available[shares > 0] / shares[shares > 0]
        )
        total_tokens = feasible_totals.min(initial=available[has_target].sum())
    targets = shares * total_tokens

    # Weight squared errors by 1 / available so small and large domains converge at similar rates.
    scale = np.divide(1, available, out=np.zeros_like(available), where=has_target)

    def compute_loss(totals: np.ndarray) -> np.ndarray:
        return (totals - targets) ** 2 @ scale

    steps = []
    max_deviation = tolerance * total_tokens
    while (
        len(steps) < max_passes
        and (abs(expected - targets)[has_target] > max_deviation).any()
    ):
        candidate_steps = np.outer(_STEP_SIZES, (targets - expected) * scale)
        candidate_totals = _compute_expected_tokens(
            documents, steps, candidate_steps, max_rate
        )
        best_idx = compute_loss(candidate_totals).argmin()
        if compute_loss(candidate_totals[best_idx]) > (1 - tolerance) * compute_loss(
            expected
        ):
            break
        steps.append(candidate_steps[best_idx])
        expected = candidate_totals[best_idx]
    target_tokens = {
        d: t
        for d, t, targeted in zip(domains, targets.tolist(), has_target)
        if targeted
    }
    return Mixture(
        tuple(steps), max_rate, target_tokens, dict(zip(domains, expected.tolist()))
    )


def _compute_expected_tokens(
    documents: DataFrame,
    steps: Sequence[np.ndarray],
    candidate_steps: np.ndarray,
    max_rate: float,
) -> np.ndarray:
    """Return the expected tokens per domain across all documents, for each candidate next step."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(candidate_steps)
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"], candidate_steps.shape[1])
            rates = (
                _compute_sampling_rates(posteriors, steps, max_rate)
                + candidate_steps @ posteriors.T
            )
            sums += (
                np.clip(rates, 0, max_rate) * batch["n_tokens"].to_numpy() @ posteriors
            )
        yield pa.record_batch({"sums": [sums.ravel()]})

    sum_exprs = (f"coalesce(sum(sums[{i}]), 0)" for i in range(candidate_steps.size))
    totals = (
        documents.mapInArrow(compute_partial_sums, "sums array<double>")
        .selectExpr(*sum_exprs)
        .first()
    )
    return np.reshape(tuple(totals), candidate_steps.shape)


def _compute_sampling_rates(
    posteriors: np.ndarray, steps: Sequence[np.ndarray], max_rate: float
) -> np.ndarray:
    rates = np.full(len(posteriors), min(1.0, max_rate))
    for step in steps:
        rates = np.clip(rates + posteriors @ step, 0, max_rate)
    return rates


def _to_matrix(posteriors: pa.Array, n_domains: int) -> np.ndarray:
    matrix = np.zeros((len(posteriors), n_domains))
    if n_domains:
        values = (
            posteriors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_domains)
        )
        matrix[posteriors.is_valid().to_numpy(zero_copy_only=False)] = np.nan_to_num(
            values
        )
    return matrix
