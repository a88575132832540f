import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardwarden.llm.recipe import read_table
from cardwarden.runtime import stored
from tests.llm.corpus import (
    documents,
    read_input_rows,
    sort_rows,
    edge_case_rows,
    to_sorted_tuples,
)


def collect_ids_by_stage(spark, docs_df, data_dir):
    input_columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stored(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]
        )
    return ids_by_stage


def test_every_stage_takes_effect_and_retains_clean_documents(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    longest_text = max(table["text"], key=len)
    edge_cases = [(doc_id and doc_id * 100, text) for doc_id, text in edge_case_rows()]
    extra_rows = [
        *edge_cases,
        (5_001, longest_text.replace(" ", "", 1)),
        (5_002, f"{longest_text} appendix"),
    ]
    docs_df = documents(
        spark,
        [*zip(table["doc_id"], table["text"]), *extra_rows],
        lang=table["lang"] + [None] * len(extra_rows),
    )
    language_filtered, exact_deduped, near_deduped, mixed, packed = (
        collect_ids_by_stage(spark, docs_df, data_dir)
    )

    labels = read_input_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    toxic_ids = {doc_id for doc_id, _, toxic in labels if toxic}
    assert clean_ids <= set(language_filtered) and not {90_000, 90_100, 90_200} & set(
        language_filtered
    )
    assert (
        5_001 in language_filtered
        and 5_001 not in exact_deduped
        and exact_deduped.count(90_300) <= 1
    )
    assert (
        5_002 in exact_deduped
        and 5_002 not in near_deduped
        and len(near_deduped) > 0.9 * len(exact_deduped)
    )
    assert len(clean_ids & set(mixed)) > 0.95 * len(clean_ids & set(near_deduped))
    assert len(toxic_ids & set(mixed)) < 0.5 * len(toxic_ids & set(near_deduped))
    assert set(packed) == set(mixed)


@pytest.mark.parametrize(
    "name, rows",
    [("exact_dedup", 8), ("simhash_near_dedup", 8), ("mix_to_target_weights", 12)],
)
def test_downstream_stages_handle_unfiltered_edge_cases(spark, tmp_path, name, rows):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, edge_case_rows()), str(tmp_path)
    )
    assert to_sorted_tuples(result, "rate", "document") == [("extra", "extra")] * rows


def test_packing_handles_unfiltered_edge_cases(spark, tmp_path):
    chunks_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, edge_case_rows()), str(tmp_path)
    )
    assert to_sorted_tuples(chunks_df.filter("piece = 0"), "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in edge_case_rows()
    )


def test_empty_input(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert (
        spark.read.parquet(str(tmp_path / "sequences"))
        .select("sequence_id", "ids")
        .collect()
        == []
    )
