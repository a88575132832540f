"""Resample a corpus to target domain weights when domain assignments are probabilistic.

Document i, sampled at rate r(i), contributes an expected ``r(i) * tokens(i) * posterior(i, d)`` tokens to domain d.
The rates minimise the squared errors between the domain totals and their targets, each divided by its target,
subject to ``0 <= r <= max_rate``. Each projected gradient descent step is one aggregation over all documents. It
updates every rate by the dot product of its posterior and a step vector, so those vectors are the only state: no
per-document rates are stored or collected. Only DataFrame operations run on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cardwarden.runtime import stored

# Target shares below this value, including zero, are clamped to it when normalising the errors.
_MIN_SHARE = 1e-3
_LOSS_HISTORY_SIZE = 5


@dataclass(frozen=True)
class SamplingRates:
    """Sampling rate as a function of ``posterior``, defined by an initial rate, gradient steps and a scale factor."""

    start: float
    max_rate: float
    steps: tuple[list[float], ...] = ()
    scale: float = 1.0

    def column(self) -> Column:
        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = rate + sum(
                col("posterior")[domain] * step[domain]
                for domain in range(len(self.steps[0]))
            )
            return least(greatest(updated_rate, lit(0.0)), lit(self.max_rate))

        rate = lit(self.start)
        if self.steps:
            rate = aggregate(
                expr(f"array({', '.join(map(_array_sql, self.steps))})"),
                rate,
                apply_step,
            )
        rate = least(rate * self.scale, lit(self.max_rate))
        return when(col("posterior").isNotNull(), rate).otherwise(0.0)


def fit_sampling_rates(
    classified: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    *,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> SamplingRates:
    """Fit sampling rates on a materialised DataFrame with ``tokens`` and a ``posterior`` ordered like ``weights``.

    If ``total_tokens`` is omitted, the mix is as large as ``max_rate`` allows. Infeasible targets get the closest fit,
    and domains with no tokens are excluded. The fit converges when no total's relative change exceeds ``tolerance``.
    """
    shares = np.array(weights, float)
    if (shares < 0).any() or not shares.sum() > 0 or max_rate <= 0:
        raise ValueError(
            "Weights must not be negative, and their sum and max_rate must be positive"
        )
    available_tokens, _ = _compute_mix_stats(
        classified, SamplingRates(1.0, 1.0), len(shares)
    )
    shares *= available_tokens > 0
    if not shares.any():
        return SamplingRates(
            0.0 if available_tokens.any() else min(1.0, max_rate), max_rate
        )
    shares /= shares.sum()

    def get_max_mix_size(tokens: np.ndarray) -> float:
        return min(tokens[shares > 0] / shares[shares > 0])

    # The normalisers are proportional to the targets, scaled to at least each domain's available tokens.
    units = np.maximum(shares, _MIN_SHARE)
    solve = partial(
        _run_projected_gradient,
        classified,
        units * max(available_tokens / units),
        tolerance,
        max_steps,
    )
    mix_size = (
        get_max_mix_size(max_rate * available_tokens)
        if total_tokens is None
        else total_tokens
    )
    initial_rate = float(min(mix_size / available_tokens.sum(), max_rate))
    rates, expected, _ = solve(
        SamplingRates(initial_rate, float(max_rate)),
        initial_rate * available_tokens,
        mix_size * shares,
    )
    if total_tokens is not None:
        return rates
    # Some of the scarcest domain's tokens are in downsampled documents. Refit the other domains to what remains.
    rates, _, peak_rate = solve(rates, expected, get_max_mix_size(expected) * shares)
    return replace(rates, scale=max_rate / peak_rate) if peak_rate else rates


def mix_to_weights(
    classified: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    *,
    seed: int = 42,
) -> DataFrame:
    """Add each document's fitted ``rate`` and integer ``copies``, stochastically rounded using a hash of its id.

    ``classified`` must have ``doc_id``, ``tokens`` and ``posterior``; see ``fit_sampling_rates``. Rows with a null
    posterior get rate 0, and rows without tokens contribute to no target. Duplicate rows are each counted and get the
    same ``copies``. Existing output columns are overwritten and others are preserved. Empty input gives empty output.
    """
    classified = stored(classified.drop("rate", "copies"))
    rates = fit_sampling_rates(classified, weights, total_tokens, max_rate)
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(f"mix {seed}"), "doc_id", "tokens"), 24)
        / 2.0**40
    )
    return classified.withColumn("rate", rates.column()).withColumn(
        "copies", floor(col("rate") + uniform_hash)
    )


def _array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def _compute_mix_stats(
    classified: DataFrame, rates: SamplingRates, num_domains: int
) -> tuple[np.ndarray, float]:
    """Return the expected token count per domain and the highest sampling rate."""
    rates_df = classified.select("tokens", "posterior", rates.column().alias("rate"))
    token_sums = (
        F.sum(expr(f"rate * tokens * posterior[{domain}]"))
        for domain in range(num_domains)
    )
    *expected, peak_rate = (
        value or 0.0 for value in rates_df.agg(*token_sums, F.max("rate")).first()
    )
    return np.array(expected), peak_rate


def _run_projected_gradient(
    classified: DataFrame,
    units: np.ndarray,
    tolerance: float,
    max_steps: int,
    rates: SamplingRates,
    expected: np.ndarray,
    targets: np.ndarray,
) -> tuple[SamplingRates, np.ndarray, float]:
    """Run spectral projected gradient (Birgin et al., 2000). Return the rates and their ``_compute_mix_stats``.

    Dividing each gradient by its document's token count bounds the curvature by 1, so a step size of 1 is safe.
    Larger sizes are estimated from the last step's curvature, with backtracking if the loss exceeds all recent losses.
    """
    losses = [((targets - expected) ** 2 / units).sum()]
    step_size = 1.0
    peak_rate = 0.0
    for _ in range(max_steps):
        step = (step_size * (targets - expected) / units).round(12)
        trial_rates = replace(rates, steps=(*rates.steps, step.tolist()))
        trial_expected, trial_peak_rate = _compute_mix_stats(
            classified, trial_rates, len(units)
        )
        loss = ((targets - trial_expected) ** 2 / units).sum()
        delta = trial_expected - expected
        if step_size > 1 and loss > max(losses[-_LOSS_HISTORY_SIZE:]):
            step_size = max(step_size / 4, 1.0)
            continue
        rates = trial_rates
        expected = trial_expected
        peak_rate = trial_peak_rate
        losses = [*losses, loss]
        if (np.abs(delta) <= tolerance * expected).all():
            break
        step_size = max(round(step @ delta / (delta @ (delta / units)), 1), 1.0)
    return rates, expected, peak_rate
