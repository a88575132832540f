"""A logistic regression classifier that predicts per-domain probabilities from a document's terms.

Feature selection and inference use only DataFrame operations.
"""

import json
import zlib
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    crc32,
    exp,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from cardwarden.llm.texts import let, text_or_empty
from cardwarden.runtime import stored

_TOKEN = r"[\p{L}\p{N}]++|(\S)\1*+"
# With a few domains, an uninformative term reaches this G statistic by chance about 1% of the time.
_MIN_G_STATISTIC = 9
_RIDGE_PENALTY = 0.1
# Keeps the ridge penalty finite when a term is not indicative of a domain.
_MIN_LOG_RATIO = 1e-3
# Fitting stops when the expected relative decrease in loss falls below this threshold.
_TOLERANCE = 1e-9
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log odds: ``base`` holds the intercepts and ``terms`` holds the weights of each selected term."""

    domains: tuple[str, ...]
    base: Sequence[float]
    terms: Mapping[str, Sequence[float]]

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``tokens`` (the token count) and ``posterior`` (probabilities in the order of ``domains``).

        A token is a word or a run of one symbol. Null text is treated as empty and has no tokens. Existing columns
        with these names are overwritten; other columns and duplicate rows are preserved. No shuffle is required.
        """
        lookup_weights = _build_lookup(self.terms, "array<double>")
        zero_weights = lit([0.0] * len(self.domains))

        def add_term_weights(logits: Column, term: Column) -> Column:
            return zip_with(
                logits,
                coalesce(lookup_weights(term), zero_weights),
                lambda logit, weight: logit + weight,
            )

        def score_tokens(tokens: Column) -> Column:
            intercepts = lit(list(self.base)).cast("array<double>")
            logits = aggregate(_extract_features(tokens), intercepts, add_term_weights)
            return struct(
                size(tokens).cast("long").alias("tokens"),
                let(logits, _softmax).alias("posterior"),
            )

        scored = documents.withColumn(
            "tokens", let(_tokenize(text_or_empty()), score_tokens)
        )
        return scored.withColumns(
            {name: col("tokens")[name] for name in ("tokens", "posterior")}
        )


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    max_examples: int = 10_000,
) -> DomainClassifier:
    """Train a classifier for ``domains`` on the documents listed in ``labels`` (``doc_id``, ``domain``).

    Samples up to ``max_examples`` labels by smallest ``doc_id`` hash. All discriminative terms are kept, because terms
    from a low-resource language rank far below the common words of a high-resource one. Labels that are null or not in
    ``domains`` are ignored, and duplicate examples count once. With no examples, every domain is equally likely.
    """
    sampled_labels = labels.select("doc_id", "domain").filter(
        col("domain").isin(list(domains))
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "domain").limit(
        max_examples
    )
    examples = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = examples.distinct().select(
        "domain", let(_tokenize(col("text")), _extract_features).alias("terms")
    )
    examples = stored(examples)

    counts = array(*(count_if(col("domain") == domain) for domain in domains)).alias(
        "counts"
    )
    term_counts = (
        examples.select("domain", explode("terms").alias("term"))
        .groupBy("term")
        .agg(counts)
    )
    term_scores = term_counts.withColumn(
        "evidence", _g_statistic(col("counts"), examples.agg(counts).first().counts)
    )
    vocabulary = sorted(
        row.term
        for row in term_scores.filter(col("evidence") >= _MIN_G_STATISTIC)
        .select("term")
        .collect()
    )

    # Index 0 is reserved for the intercept, which is present in every example.
    lookup_index = _build_lookup(
        {term: index for index, term in enumerate(vocabulary, 1)}, "int"
    )
    active_features = sort_array(
        array_prepend(array_compact(transform("terms", lookup_index)), 0)
    ).alias("held")
    grouped_examples = (
        examples.select("domain", active_features).groupBy("held").agg(counts).toArrow()
    )
    grouped_examples = sorted(
        zip(*(column.to_numpy() for column in grouped_examples.columns)),
        key=lambda row: row[0].tobytes(),
    )
    if not grouped_examples:
        return DomainClassifier(tuple(domains), [0.0] * len(domains), {})
    feature_sets, label_counts = zip(*grouped_examples)
    intercepts, *weights = _fit_logistic_weights(
        feature_sets, np.array(label_counts, float), len(vocabulary) + 1
    ).tolist()
    return DomainClassifier(tuple(domains), intercepts, dict(zip(vocabulary, weights)))


def _build_lookup(
    values: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a term in a constant hash table, returning null if it is missing.

    Entries are bucketed because a lookup in a single Spark map is a linear scan.
    """
    buckets = [{} for _ in range(len(values) + 1)]
    for term, value in values.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = value
    table = from_json(lit(json.dumps(buckets)), f"array<map<string, {value_type}>>")
    return lambda term: get(
        table, (crc32(term.cast("binary")) % len(buckets)).cast("int")
    )[term]


def _fit_logistic_weights(
    feature_sets: Sequence[np.ndarray], label_counts: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit ridge-penalized logistic regression on sets of term indices and their per-domain label counts.

    Features are sparse, so absent terms cost no memory or compute. Each weight's prior scale follows the log ratio
    of its term's in-domain and out-of-domain rates (after Wang and Manning, 2012). With a uniform penalty, the many
    common words would explain away the few domain-specific ones.
    """
    indices = np.concatenate(feature_sets, dtype=np.intp)
    lengths = np.array([len(features) for features in feature_sets])
    offsets, example_counts, label_counts = (
        np.cumsum(lengths) - lengths,
        label_counts.sum(axis=1),
        label_counts.T,
    )

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, np.repeat(values, lengths), num_features)

    in_domain = np.array([sum_by_term(row) for row in label_counts])
    # Smooth with one pseudo-count per term, split in proportion to domain size, to keep the ratios finite.
    in_domain += (in_domain[:, :1] + 1) / (in_domain[:, 0] + 1).sum()
    out_of_domain = in_domain.sum(axis=0) - in_domain
    ratios = (
        in_domain
        / in_domain[:, :1]
        * out_of_domain[:, :1]
        / np.where(out_of_domain > 0, out_of_domain, 1)
    )
    penalties = _RIDGE_PENALTY / (np.log(np.maximum(ratios, 1)) ** 2 + _MIN_LOG_RATIO)
    penalties[:, 0] = _RIDGE_PENALTY

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.array([np.add.reduceat(row[indices], offsets) for row in weights])
        log_probs = logits - np.logaddexp.reduce(logits)
        gradient = (
            np.array(
                [
                    sum_by_term(row)
                    for row in example_counts * np.exp(log_probs) - label_counts
                ]
            )
            + penalties * weights
        )
        return (penalties * weights**2).sum() / 2 - (
            label_counts * log_probs
        ).sum(), gradient

    # The loss has higher curvature along frequent terms, so precondition them to take smaller steps.
    return _minimise_lbfgs(
        compute_loss_and_gradient,
        np.zeros((len(label_counts), num_features)),
        1 / (penalties + sum_by_term(example_counts) / 500),
    ).T


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS (Nocedal, 1980) with a diagonal ``preconditioner``."""
    (loss, gradient), history, gamma = (
        objective(weights),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    while True:
        step, alphas = -gradient, []
        for weight_delta, gradient_delta, curvature in reversed(history):
            alphas.append((weight_delta * step).sum() / curvature)
            step -= alphas[-1] * gradient_delta
        step *= gamma * preconditioner
        for weight_delta, gradient_delta, curvature in history:
            step += (
                alphas.pop() - (gradient_delta * step).sum() / curvature
            ) * weight_delta
        while (expected_decrease := -(gradient * step).sum()) > _TOLERANCE * max(
            loss, 1
        ):
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return weights
        gradient_delta = new_gradient - gradient
        history.append(
            (step, gradient_delta, curvature := (step * gradient_delta).sum())
        )
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        gamma = curvature / (preconditioner * gradient_delta**2).sum()


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def _extract_features(tokens: Column) -> Column:
    """Return the distinct tokens plus a lexical diversity feature, since no single word indicates repetitive text."""

    def add_diversity_feature(terms: Column) -> Column:
        # Unlike the raw type-token ratio, the ratio of logarithms is nearly independent of text length.
        diversity_bin = floor(
            20 * log1p(size(terms)) / log1p(greatest(size(tokens), lit(1)))
        )
        return array_append(
            terms, concat(lit("variety "), diversity_bin.cast("string"))
        )

    return let(array_distinct(tokens), add_diversity_feature)


def _g_statistic(counts: Column, domain_sizes: Sequence[int]) -> Column:
    """Compute the G-test statistic for independence between term presence and domain."""

    def log_likelihood(count: Column, total: int) -> Column:
        return sum(
            observed * log(greatest(observed, lit(1)) / max(total, 1))
            for observed in (count, total - count)
        )

    term_counts = [counts[index] for index in range(len(domain_sizes))]
    return 2 * (
        sum(map(log_likelihood, term_counts, domain_sizes))
        - log_likelihood(sum(term_counts), sum(domain_sizes))
    )


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        return transform(
            exp_logits,
            lambda value: value
            / aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x),
        )

    return let(
        transform(logits, lambda logit: exp(logit - array_max(logits))), normalize
    )
