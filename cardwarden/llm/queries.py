"""Run each corpus operator on a full table with its production settings. Large outputs are reported as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cardwarden.llm import recipe
from cardwarden.llm.chat_layouts import normalize_turns
from cardwarden.llm.chat_template import format_chats, extract_masked_text, parse_turns
from cardwarden.llm.exact_copies import build_dedup_index
from cardwarden.llm.licenses import scan_licenses
from cardwarden.llm.mixing import mix_to_weights
from cardwarden.llm.near_copies import group_near_duplicates
from cardwarden.llm.packing import estimate_shard_count, pack_chunks
from cardwarden.llm.recipe import read_table
from cardwarden.llm.repeated_passages import remove_repeated_passages
from cardwarden.llm.secrets import ENTROPY_RULES, PATTERN_RULES, scan_secrets
from cardwarden.llm.vector_search import quantize, top_k_search

# DuckDB reference SQL for two of the queries.
EXACT_COPY_GROUPS_SQL = r"""
    SELECT doc_id, first(doc_id) OVER equal AS keep_id, count(*) OVER (PARTITION BY key) AS group_size,
           row_number() OVER equal = 1 AS kept, sha256(key) AS text_sha256
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key FROM documents)
    WINDOW equal AS (PARTITION BY key ORDER BY length(coalesce(text, '')) DESC, doc_id)"""
HIGHEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and summarize the removed and kept bytes per document."""
    return remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def audit_formatted_chats(chats: DataFrame) -> DataFrame:
    """Format chats in any supported layout, then hash the turns and loss-mask text parsed back from the output."""
    parsed = format_chats(normalize_turns(chats)).select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_masked_text(col("formatted"), col("loss_mask")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best license match and its Dice coefficient (null if none), plus all matched names."""
    best_match = get("licenses", 0)
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses.license", ",").alias("licenses"),
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return build_dedup_index(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).groups()


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    predictions = recipe.with_language(_read_documents(spark, sf_dir))
    return predictions.select(
        "doc_id", recipe.held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a hash of the pattern findings, and the spans of all findings.

    Pattern spans cover the whole match, so an assignment's span starts at the variable name.
    """
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]
    rules = [
        *(rule._replace(whole_match=True) for rule in PATTERN_RULES),
        *ENTROPY_RULES,
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, sf_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain probabilities, and its sampling rate and copy count for the target weights."""
    classified = recipe.with_domains(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    weights = recipe.DOMAIN_WEIGHTS
    mixed = mix_to_weights(
        classified.select("doc_id", "source", "tokens", "posterior"),
        list(weights.values()),
    )
    posteriors = (
        col("posterior")[index].alias(f"p_{domain}")
        for index, domain in enumerate(weights)
    )
    return mixed.select("doc_id", "source", "tokens", *posteriors, "rate", "copies")


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, with vectors quantized to 1/256."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    groups = group_near_duplicates(
        _read_documents(spark, sf_dir), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = _read_documents(spark, sf_dir)
    chunks = (
        recipe.tokenize_documents(documents)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_chunks(chunks, recipe.SEQUENCE_TOKENS, estimate_shard_count(documents))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", spread=True)
