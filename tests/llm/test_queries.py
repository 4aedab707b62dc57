"""Test the jobs and the pipeline on the sample tables with production settings."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.prose import split_words
from tests.llm.test_repeats import brute_force_remove_repeats as without_repeats
from touchline.definitions import get_sql_definition
from touchline.llm import queries
from touchline.llm.frames import read_table, store


@pytest.fixture(scope="module")
def root(sample_root):
    return sample_root("sf0.001")


@pytest.fixture(scope="module")
def texts(root):
    return dict(columns(root, "documents", "doc_id", "text"))


def columns(root: str, table: str, *column_names: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{root}/{table}.parquet", columns=list(column_names))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(job_name: str, root: str):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.register(table, pq.read_table(f"{root}/{table}.parquet"))
        return connection.sql(get_sql_definition(job_name)).to_arrow_table()


@pytest.mark.parametrize("job", [queries.url_verdicts, queries.near_duplicate_groups])
def test_job_matches_reference_sql(spark, root, job):
    assert_same_rows(job(spark, root), run_reference_sql(job.__name__, root))


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, sample_root):
    root = sample_root("sf0.1")
    labels = dict(columns(root, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, root).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) > 0.97


def test_nearest_embeddings_meet_recall_target(spark, sample_root):
    root = sample_root("sf0.1")
    ids, vectors = map(
        np.array, zip(*columns(root, "embeddings", "vec_id", "embedding"))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (id, neighbour_id)
        for id, query_vector in zip(ids, unit_vectors)
        if id % 50 == 0
        for neighbour_id in ids[np.argsort(unit_vectors @ -query_vector)[1:6]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, root).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )


def test_repeated_passages_summary_matches_brute_force(spark, root, texts):
    expected = {
        (
            id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for id, size, spans, kept_bytes in without_repeats(list(texts.items()), 50)
    }
    assert set(map(tuple, queries.repeated_passages(spark, root).collect())) == expected


def test_every_pipeline_stage_takes_effect(spark, root, texts, with_clashes):
    docs_df = read_table(spark, root, "documents")
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", None, 0),
        (None, texts[0][:90], None, "x", None),
    ]
    docs_df = with_clashes(
        docs_df.union(
            spark.createDataFrame(edge_case_rows + edge_case_rows[:1], docs_df.schema)
        )
    )
    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = store(stage(spark, docs_df, root))
        stage_outputs.append({row.doc_id: row.text or "" for row in docs_df.collect()})
    non_toxic, deduplicated, decontaminated, pseudonymized, mixed = stage_outputs

    toxic_ids = {
        id for id, label in columns(root, "labels", "doc_id", "toxic") if label
    }
    assert len(toxic_ids & set(non_toxic)) < len(toxic_ids) / 2 and len(
        non_toxic
    ) > 0.75 * len(texts)
    component_by_doc = {
        row["doc_id"]: row["component_id"]
        for row in run_reference_sql("near_duplicate_groups", root).to_pylist()
    }
    assert Counter(component_by_doc.get(id, id) for id in deduplicated) == Counter(
        {component_by_doc.get(id, id) for id in non_toxic}
    )
    benchmark_items = [item for item, in columns(root, "benchmark", "text")]
    assert set(decontaminated) == {
        id
        for id, text in deduplicated.items()
        if not any(item in text for item in benchmark_items)
    }

    def extract_emails(corpus: dict) -> set[str]:
        return set(re.findall(r"\S+@\S+", " ".join(corpus.values())))

    assert {-1, -2, None} < set(pseudonymized) == set(decontaminated) > set(mixed)
    assert (
        len(extract_emails(pseudonymized) - extract_emails(decontaminated))
        == len(extract_emails(decontaminated))
        > 0
    )
    sampled_word_count = sum(len(split_words(row.text)) for row in docs_df.collect())
    assert sampled_word_count == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in pseudonymized.values()), rel=0.05
    )
