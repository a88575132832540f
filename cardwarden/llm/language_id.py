"""Language identification with a small byte-level convolutional neural network.

Bytes are embedded, convolved with filters of several widths, max-pooled over a window and classified with a
softmax. The network is trained in NumPy on a bounded sample. Inference runs on the executors, over every
window of every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    col,
    create_map,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from cardwarden.llm.texts import let, lengths_to_offsets, concat_ranges, text_or_empty
from cardwarden.operators.running import top_per_group
from cardwarden.runtime import register_pickle_by_value

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_TEXTS_PER_BATCH = 256
_WINDOWS_PER_BATCH = 128
_LETTER_BYTES = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Training uses at most ``max_documents`` distinct texts, split evenly across languages, and at most
    ``windows_per_document`` evenly spaced windows from each. Only this sample is collected to the driver.
    """

    window: int = 64
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters_per_width: int = 8
    max_documents: int = 4_000
    windows_per_document: int = 16
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 42


class ByteNetwork:
    """Byte-level CNN with forward and backward passes. Narrow filters are full-width filters with masked taps."""

    def __init__(self, num_classes: int, settings: NetworkSettings):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.reach = max(settings.widths)
        self.taps = (
            np.repeat(np.arange(self.reach), settings.embedding)[:, None] < widths
        )
        self.weights = [
            rng.normal(0, 1, (256, settings.embedding)).astype(np.float32),
            (
                rng.normal(0, 1, self.taps.shape)
                * self.taps
                / np.sqrt(self.taps.sum(0))
            ).astype(np.float32),
            np.zeros(len(widths), np.float32),
            rng.normal(0, 0.1, (len(widths), num_classes)).astype(np.float32),
            np.zeros(num_classes, np.float32),
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        embedding, kernel, _, output_weights, _ = self.weights
        patches, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        features, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_features = (grad_logits @ output_weights.T) * (features > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_features[None], 0)
        grad_feature_maps = grad_feature_maps.reshape(len(patches), -1)
        grad_bytes = (grad_feature_maps @ kernel.T).reshape(-1, embedding.shape[1])
        byte_ids = self._grams(windows).ravel()
        grad_embedding = np.stack(
            [np.bincount(byte_ids, column, 256) for column in grad_bytes.T], axis=1
        )
        grad_kernel = (patches.T @ grad_feature_maps) * self.taps
        return [
            grad_embedding,
            grad_kernel,
            grad_features.sum(0),
            features.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def train(
        self, windows: np.ndarray, labels: np.ndarray, settings: NetworkSettings
    ) -> None:
        """Train on class-balanced batches with Adam and linear learning rate decay. ``labels`` must be sorted."""
        rng = np.random.default_rng(settings.seed)
        _, class_offsets, class_counts = np.unique(
            labels, return_index=True, return_counts=True
        )
        moments = [
            np.zeros((2, *weights.shape), np.float32) for weights in self.weights
        ]
        for step in range(1, settings.steps + 1):
            sampled_classes = rng.integers(len(class_counts), size=settings.batch_size)
            batch_indices = class_offsets[sampled_classes] + rng.integers(
                class_counts[sampled_classes]
            )
            lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
            gradients = self.gradients(windows[batch_indices], labels[batch_indices])
            for weights, (exp_avg, exp_avg_sq), gradient in zip(
                self.weights, moments, gradients
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                weights -= (
                    lr
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
                )

    def _grams(self, windows: np.ndarray) -> np.ndarray:
        return sliding_window_view(windows.T, self.reach, axis=0)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps, the latter indexed by (position, window, filter)."""
        ngrams = self._grams(windows)
        patches = self.weights[0].take(ngrams, axis=0).reshape(-1, len(self.taps))
        return patches, (patches @ self.weights[1]).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, _, filter_bias, output_weights, output_bias = self.weights
        features = np.maximum(pooled + filter_bias, 0)
        logits = features @ output_weights + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork
    window: int

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text`` only, without a shuffle.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Existing ``lang_pred`` and ``score`` columns are overwritten;
        all other columns and duplicate rows are preserved.
        """
        if not self.languages:
            return documents.withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = (
                texts[i : i + _TEXTS_PER_BATCH]
                for i in range(0, len(texts) + 1, _TEXTS_PER_BATCH)
            )
            probs = np.concatenate(
                [self._shares(batch.to_pylist()) for batch in batches]
            )
            score = probs.max(axis=1).clip(0, 1)
            labels = np.where(
                score > 0,
                np.array(self.languages, object)[probs.argmax(axis=1)],
                UNDETERMINED,
            )
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), score], ["lang_pred", "score"]
            )

        text = (
            when(text_or_empty().rlike(_LETTER), text_or_empty())
            .otherwise("")
            .cast("binary")
        )
        # Mark the UDF nondeterministic, or a filter on the prediction would be pushed down and run inference twice.
        predictions = documents.withColumn(
            "lang_pred", predict_language.asNondeterministic()(text)
        )
        return predictions.withColumns(
            {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
        )

    def _shares(self, texts: Sequence[bytes]) -> np.ndarray:
        """Average each text's window probabilities, weighted by letter count. Windows overlap to cover all n-grams."""
        stride = self.window - self.network.reach + 1
        lengths = np.array([len(text) for text in texts], np.int64)
        counts = -(-lengths // stride)
        data = np.frombuffer(
            b"".join(text.lower().ljust(len(text) + self.window) for text in texts),
            np.uint8,
        )
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = lengths_to_offsets(lengths + self.window)[
            text_indices
        ] + stride * concat_ranges(np.zeros_like(counts), counts)
        scores = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(i, i + _WINDOWS_PER_BATCH)
            windows = sliding_window_view(data, self.window)[starts[batch]]
            letter_counts = _LETTER_BYTES.take(windows).sum(axis=1, keepdims=True)
            np.add.at(
                scores,
                text_indices[batch],
                letter_counts * self.network.probabilities(windows),
            )
        return scores / scores.sum(axis=1, keepdims=True).clip(min=1e-9)


def train_language_model(
    labelled_df: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. The result is independent of row order and partitioning.

    Rows with a null language or no letters are skipped, texts are deduplicated, and other
    columns are ignored. Empty input produces a model with no languages.
    """
    examples = _sample_windows(labelled_df, settings)
    languages = tuple(dict.fromkeys(language for language, _ in examples))
    network = ByteNetwork(len(languages), settings)
    if examples:
        data = b"".join(window.lower().ljust(settings.window) for _, window in examples)
        labels = np.array([languages.index(language) for language, _ in examples])
        network.train(
            np.frombuffer(data, np.uint8).reshape(-1, settings.window), labels, settings
        )
    return LanguageModel(languages, network, settings.window)


def _sample_windows(
    labelled_df: DataFrame, settings: NetworkSettings
) -> list[tuple[str, bytes]]:
    """Return sorted (language, window) pairs, sampled from the texts with the lowest hashes in each language."""
    df = labelled_df.select(col("lang").cast("string"), text_or_empty().alias("text"))
    df = df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    df = df.withColumn("draw", xxhash64(lit(settings.seed), "text") / 2.0**64 + 0.5)
    lang_counts = (
        df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(settings.max_documents + 1)
    )
    if len(lang_counts) > settings.max_documents:
        raise ValueError("There are more languages than max_documents")
    if not lang_counts:
        return []

    # Prefilter to about twice the quota so that a large language cannot skew the ranking stage.
    quota = settings.max_documents // len(lang_counts)
    thresholds = create_map(
        *(
            lit(value)
            for lang, count in lang_counts
            for value in (lang, 2 * quota / count)
        )
    )

    def extract_windows(text):
        num_windows = least(
            ceil(length(text) / settings.window), lit(settings.windows_per_document)
        )
        stride = greatest(floor(length(text) / num_windows), lit(settings.window))
        starts = sequence(lit(1), (num_windows - 1) * stride + 1, stride)
        return transform(
            starts, lambda start: substring(text, start.cast("int"), settings.window)
        )

    candidates = df.filter(col("draw") <= thresholds[col("lang")])
    candidates = candidates.select(
        "lang",
        "draw",
        let(col("text").cast("binary"), extract_windows).alias("windows"),
    )
    sample = top_per_group(
        candidates.distinct(), ["lang"], ["draw"], quota, "place"
    ).collect()
    return sorted((row.lang, bytes(window)) for row in sample for window in row.windows)


register_pickle_by_value(__name__)
