"""Convert raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input columns, whatever
their names. Null text is treated as empty, IDs may be null or duplicated, and empty input gives empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cardwarden.llm import recipe
from cardwarden.llm.exact_copies import build_dedup_index
from cardwarden.llm.language_id import UNDETERMINED
from cardwarden.llm.mixing import mix_to_weights
from cardwarden.llm.near_copies import drop_near_duplicates
from cardwarden.llm.packing import assemble_sequences, estimate_shard_count, pack_chunks
from cardwarden.runtime import new_scratch_path, stored
from cardwarden.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident prediction from a language classifier trained on ``docs``."""
    classified = recipe.with_language(
        _select_with_row_struct(docs, "doc_id", "text", "lang")
    )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= recipe.MIN_LANGUAGE_SCORE
    )
    return classified.filter(is_known_language).select("document.*")


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return build_dedup_index(docs).kept_documents()


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID from each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains above their target weight, never upsampling. Identical rows are kept or dropped together."""
    labels = recipe.read_table(spark, sf_dir, "labels")
    classified = recipe.with_domains(
        _select_with_row_struct(docs, "doc_id", "text"), labels
    ).drop("text")
    return (
        mix_to_weights(classified, list(recipe.DOMAIN_WEIGHTS.values()))
        .filter("copies > 0")
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ``ids``, and assign each chunk a sequence and an offset within it."""
    return pack_chunks(
        recipe.tokenize_documents(docs),
        recipe.SEQUENCE_TOKENS,
        estimate_shard_count(docs),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("mix_to_target_weights", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared scratch directory and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, to avoid name collisions with columns an operator adds."""
    return docs.select(*columns, struct("*").alias("document"))


if __name__ == "__main__":
    main()
