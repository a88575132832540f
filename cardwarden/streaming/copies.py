"""Deduplication of score streams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Select ``score_id`` and ``columns``, deduplicated by ``score_id`` no matter how late duplicates arrive.

    The state store keeps one key per score.
    """
    return deduplicate_within_batches(scores, *columns).dropDuplicates(["score_id"])


def deduplicate_within_batches(scores: DataFrame, *columns: str) -> DataFrame:
    """Select ``score_id`` and ``columns``, deduplicated by ``score_id`` within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key would go to one task.
    """
    scores = scores.select("score_id", *columns)
    return scores.mapInArrow(_keep_first_per_score_id, scores.schema)


def _keep_first_per_score_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["score_id"], return_index=True)
        yield batch.take(first_indices)
