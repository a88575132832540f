from pathlib import Path

import numpy as np
import pytest

from cardwarden.llm import queries, recipe
from cardwarden.llm.domains import fit_domain_classifier
from cardwarden.llm.mixing import mix_to_weights
from tests.llm.corpus import (
    documents,
    read_input_rows,
    edge_case_rows,
    random_text,
    uses_python_udf,
    to_sorted_tuples,
)

CLASSIFIED_SCHEMA = "doc_id long, tokens long, posterior array<double>, rate string"
RNG = np.random.default_rng(0)
TOKENS = RNG.integers(1, 500, 600)
POSTERIORS = RNG.dirichlet([0.3, 0.1, 0.05], 600)


def collect_rates_and_copies(spark, *mix_args):
    rows = list(zip(range(600), TOKENS.tolist(), POSTERIORS.tolist(), ["extra"] * 600))
    result = mix_to_weights(
        spark.createDataFrame(rows, CLASSIFIED_SCHEMA).coalesce(2), *mix_args
    )
    assert not uses_python_udf(result)
    return np.array(sorted(to_sorted_tuples(result, "doc_id", "rate", "copies"))).T[1:]


def test_expected_token_counts_meet_feasible_targets(spark):
    rates, copies = collect_rates_and_copies(spark, [1, 1, 2], 100_000, 8)
    assert rates * TOKENS @ POSTERIORS == pytest.approx(
        [25_000, 25_000, 50_000], rel=0.002
    )
    assert rates.min() >= 0 and 1 < rates.max() <= 8
    assert (abs(copies - rates) < 1).all() and copies.sum() == pytest.approx(
        rates.sum(), rel=0.08
    )


def test_infeasible_targets_use_least_squares_fit(spark):
    matrix = (TOKENS[:, None] * POSTERIORS).T
    targets = np.array([10_000, 10_000, 80_000])
    optimal_rates = np.zeros(600)
    for i in [*range(600)] * 200:
        scaled_column = matrix[:, i] / targets
        optimal_rates[i] = np.clip(
            optimal_rates[i]
            + scaled_column
            @ (targets - matrix @ optimal_rates)
            / (scaled_column @ matrix[:, i]),
            0,
            1,
        )
    rates, _ = collect_rates_and_copies(spark, [1, 1, 8], 100_000)
    actual_loss, optimal_loss = (
        ((matrix @ x - targets) ** 2 / targets).sum() for x in (rates, optimal_rates)
    )
    assert rates.max() == 1 and rates.min() == 0
    assert actual_loss == pytest.approx(optimal_loss, rel=0.002)


def test_handles_edge_cases_and_empty_domain(spark):
    domain_a = [1.0, 0.0, 0.0]
    domain_b = [0.0, 1.0, 0.0]
    rows = [
        (1, 30, domain_a),
        (1, 30, domain_a),
        (None, 15, domain_b),
        (2, None, domain_b),
        (3, 0, domain_a),
        (4, 9, None),
    ]
    result = mix_to_weights(
        spark.createDataFrame([(*row, "extra") for row in rows], CLASSIFIED_SCHEMA),
        [1, 1, 1],
    )
    assert [
        rate for _, rate in to_sorted_tuples(result, "doc_id", "rate")
    ] == pytest.approx([0.25, 0.25, 1, 0.25, 0, 1])


def test_classifier_handles_unlabelled_rows_and_edge_cases(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 30)} {'Theorem' if doc_id % 2 else 'recipe'}")
        for doc_id in range(200)
    ]
    labels = [(doc_id, "maths" if doc_id % 2 else "food") for doc_id in range(100)]
    labels = spark.createDataFrame(
        [*labels, (None, "food"), (150, None), (151, "other")],
        "doc_id long, domain string",
    )
    docs_df = documents(spark, [*rows, *edge_case_rows()])
    classifier = fit_domain_classifier(
        docs_df, labels, ["food", "maths"], max_examples=60
    )
    assert set(classifier.terms) == {"recipe", "theorem"} and not uses_python_udf(
        classifier.classify(docs_df)
    )
    predictions = to_sorted_tuples(
        classifier.classify(docs_df), "doc_id", "text", "tokens", "posterior"
    )
    assert len(predictions) == len(rows) + len(edge_case_rows())
    for doc_id, text, token_count, posterior in predictions:
        assert token_count == len((text or "").split()) and sum(
            posterior
        ) == pytest.approx(1)
        assert doc_id not in range(200) or posterior[doc_id % 2] > 0.99


def test_vocabulary_keeps_rare_discriminative_term_alongside_frequent_words(spark):
    frequent_words = [f"word{i}" for i in range(600)]
    examples = (
        [("a", " ".join(frequent_words))] * 40
        + [("b", "plain text")] * 40
        + [("c", "plain señal")] * 4
    )
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(examples)]
    )
    labels_df = spark.createDataFrame(
        list(enumerate(domain for domain, _ in examples)), "doc_id long, domain string"
    )
    classifier = fit_domain_classifier(docs_df, labels_df, ["a", "b", "c"])
    assert {*frequent_words, "señal"} <= set(classifier.terms)
    posteriors = np.array(
        [
            row.posterior
            for row in classifier.classify(docs_df).orderBy("doc_id").collect()
        ]
    )
    assert (posteriors[80:, 2] > 0.9).all()
    # At the optimum, the gradient of the L2 penalty on the intercept equals the sum of the residuals.
    assert [40, 40, 4] - posteriors.sum(axis=0) == pytest.approx(
        0.1 * np.array(classifier.base), abs=1e-3
    )


def test_detects_most_held_out_toxic_documents_in_every_language(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        recipe.read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    labelled_df, predictions = (
        docs_df.join(labels_df, "doc_id").repartition(8).localCheckpoint(),
        [],
    )
    for fold in range(5):
        classified_df = recipe.with_domains(
            labelled_df, labels_df.where(f"doc_id % 5 != {fold}")
        )
        predictions += to_sorted_tuples(
            classified_df.where(f"doc_id % 5 = {fold}"),
            "lang",
            "quality",
            "toxic",
            "posterior",
        )
    for language in {row[0] for row in predictions}:
        language_rows = [
            (quality, toxic, np.argmax(posterior))
            for lang, quality, toxic, posterior in predictions
            if lang == language
        ]
        assert (
            np.mean([predicted == 2 for _, toxic, predicted in language_rows if toxic])
            > 0.5
        ), language
        assert (
            np.mean(
                [
                    predicted == 0
                    for quality, toxic, predicted in language_rows
                    if quality and not toxic
                ]
            )
            > 0.99
        ), language
    assert (
        np.mean(
            [
                np.argmax(posterior) == 2
                for _, _, toxic, posterior in predictions
                if toxic
            ]
        )
        > 0.85
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, domain string")
    classifier = fit_domain_classifier(docs_df, labels_df, ["a", "b"])
    assert mix_to_weights(classifier.classify(docs_df), [1, 3]).collect() == []
    unseen_df = mix_to_weights(
        classifier.classify(documents(spark, [(1, "some text")])), [1, 3]
    )
    assert to_sorted_tuples(unseen_df, "posterior", "copies") == [([0.5, 0.5], 1)]


def test_sample_dataset_matches_target_weights_and_labels(spark, data_dir):
    rates_pdf = queries.mixing_rates(spark, data_dir).toPandas().set_index("doc_id")
    posteriors = rates_pdf[[f"p_{domain}" for domain in recipe.DOMAIN_WEIGHTS]]
    expected_tokens = (rates_pdf.rate * rates_pdf.tokens) @ posteriors
    assert list(expected_tokens / expected_tokens.sum()) == pytest.approx(
        list(recipe.DOMAIN_WEIGHTS.values()), abs=0.002
    )
    labels = read_input_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    true_domains = {
        doc_id: "p_toxic" if toxic else "p_clean" if quality else "p_low_quality"
        for doc_id, quality, toxic in labels
    }
    assert (
        posteriors.idxmax(axis=1)[list(true_domains)] == list(true_domains.values())
    ).mean() > 0.9
