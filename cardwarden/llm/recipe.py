"""Production settings for the corpus jobs, and the pipeline steps that apply them to documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from cardwarden.llm.domains import fit_domain_classifier
from cardwarden.llm.language_id import train_language_model
from cardwarden.llm.tokens import Encoder, tokenize_and_chunk
from cardwarden.sources.datasets import dataset_path, repartition_if_needed

LANGUAGE_FOLDS = 5
# Keep a document if a single language accounts for at least half of it.
MIN_LANGUAGE_SCORE = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
DOMAIN_WEIGHTS = {"clean": 0.94, "low_quality": 0.05, "toxic": 0.01}
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a Parquet table, inferring its schema. ``spread`` repartitions it across all cores if it has few row groups."""
    path = dataset_path(data_dir, name)
    return (
        repartition_if_needed(spark.read.parquet(path), path)
        if spread
        else spark.read.parquet(path)
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language ID training. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0, lit(True)
    )


def with_language(documents: DataFrame) -> DataFrame:
    """Train a language ID model on the documents outside the holdout set, then predict for all documents."""
    return train_language_model(documents.filter(~held_out())).identify(documents)


def with_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify all documents into the ``DOMAIN_WEIGHTS`` domains, training on the ``quality`` and ``toxic`` labels."""
    domain = expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' "
        "WHEN quality = 1 AND toxic = 0 THEN 'clean' END"
    )
    classifier = fit_domain_classifier(
        documents, labels.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )
    return classifier.classify(documents)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_chunk(
        documents, Encoder(path, by_word=True), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
