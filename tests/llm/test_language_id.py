import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cardwarden.llm import queries, recipe
from cardwarden.llm.language_id import (
    ByteNetwork,
    NetworkSettings,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    read_input_rows,
    edge_case_rows,
    random_text,
    to_sorted_tuples,
)

# Alphabets of two synthetic languages.
ALPHABETS = {"aa": "abcdeé", "zz": "uvwxyž"}
FAST_SETTINGS = NetworkSettings(steps=60, max_documents=20)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*ALPHABETS] * 30
    rows = [
        (doc_id, random_text(doc_id, 40, ALPHABETS[language]))
        for doc_id, language in enumerate(languages)
    ]
    return documents(
        spark,
        [*rows, (70, "unlabelled"), (71, None), (72, "123")],
        lang=[*languages, None, "no", "no"],
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork(3, NetworkSettings())
    rng = np.random.default_rng(0)
    network.weights = [weights.astype(float) for weights in network.weights]
    windows = rng.integers(256, size=(6, 20))
    labels = rng.integers(3, size=6)
    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = rng.normal(0, 1e-7, weights.shape) * (gradient != 0)
        before = np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
        weights += perturbation
        after = np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
        assert gradient.any() and before - after == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predicts_from_full_text_and_handles_edge_cases(spark, labelled):
    mixed_language_text = f"{random_text(1, 3_000, ALPHABETS['aa'])} {random_text(2, 9_000, ALPHABETS['zz'])}"
    rows = [
        (1, mixed_language_text),
        (2, "BAD CAB DEED"),
        (3, "12 + 3 € 🐎"),
        *edge_case_rows(),
    ]
    model = train_language_model(labelled, FAST_SETTINGS)
    predictions = to_sorted_tuples(
        model.identify(documents(spark, rows)), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(rows)
    predictions_by_text = {
        text: (language, score) for text, language, score in predictions
    }
    assert predictions_by_text[mixed_language_text] == (
        "zz",
        pytest.approx(0.75, abs=0.03),
    )
    assert predictions_by_text["BAD CAB DEED"][0] == "aa"
    for text, (language, score) in predictions_by_text.items():
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in ALPHABETS and 0.5 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_training_is_unaffected_by_duplicates_and_partitioning(labelled):
    expected, actual = (
        train_language_model(df, FAST_SETTINGS)
        for df in (labelled, labelled.union(labelled).repartition(5))
    )
    assert expected.languages == actual.languages == ("aa", "zz")
    assert all(map(np.array_equal, expected.network.weights, actual.network.weights))


def test_held_out_labels_do_not_leak_into_training(labelled):
    relabelled_df = labelled.withColumn(
        "lang", when(recipe.held_out(), "leak").otherwise(col("lang"))
    )
    assert set(to_sorted_tuples(recipe.with_language(relabelled_df), "lang_pred")) == {
        ("aa",),
        ("zz",),
        ("und",),
    }


def test_empty_training_set(labelled):
    model = train_language_model(labelled.limit(0))
    assert set(to_sorted_tuples(model.identify(labelled), "lang_pred", "score")) == {
        ("und", 0)
    }


def test_sample_dataset_held_out_accuracy(spark, data_dir):
    true_labels = dict(read_input_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
