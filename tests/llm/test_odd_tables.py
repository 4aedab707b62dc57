"""Test the jobs and pipeline stages on empty tables and tables with nulls and duplicates."""

import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.prose import TextGenerator, split_words
from touchline.llm import queries
from touchline.llm.subwords import SubwordEncoder, read_vocabulary

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")

TEXT_GENERATOR = TextGenerator(21)
SHORT, OTHER, LONG, ITEM = (
    TEXT_GENERATOR.text(n_words) for n_words in (12, 40, 30_000, 20)
)
# Columns: doc_id, text, lang, source, n_chars.
DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, SHORT, "en", "web", len(SHORT)),
    (3, SHORT, "en", "web", len(SHORT)),
    (3, OTHER, "de", None, None),
    (4, LONG, None, "books", len(LONG)),
    (5, f"{LONG} again", "en", "books", None),
    (6, TEXT_GENERATOR.around(ITEM), "en", "web", None),
    (None, TEXT_GENERATOR.text(7), "en", "web", None),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def folder_of(tmp_path_factory, sample_root):
    """Return a function that writes rows using the sample schemas. Omitted tables are empty."""

    def write_tables(**rows_by_table: list[tuple]) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for table in TABLES:
            schema = pq.read_schema(Path(sample_root("sf0.001"), f"{table}.parquet"))
            records = [
                dict(zip(schema.names, row)) for row in rows_by_table.get(table, ())
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), corpus_dir / f"{table}.parquet"
            )
        return str(corpus_dir)

    return write_tables


@pytest.fixture(scope="module")
def odd_root(folder_of):
    return folder_of(
        documents=DOCUMENTS,
        labels=[(None, 1, 1), (3, None, None)],
        benchmark=[(1, ITEM), (1, ITEM), (None, None)],
    )


def test_language_model_scores_each_row_independently(spark, odd_root):
    ids, texts, *_ = zip(*DOCUMENTS)
    _, subword_counts = SubwordEncoder(read_vocabulary()).encode(pa.array(texts))
    expected = [
        (id, len(split_words(text)) + 1, n + 1)
        for id, text, n in zip(ids, texts, subword_counts)
    ]
    scored = queries.language_model_scores(spark, odd_root).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_subwords) for r in scored) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_pipeline_drops_only_duplicate_and_contaminated_rows(spark, odd_root):
    output_rows = corpus_pipeline.run(spark, odd_root).collect()
    ids = {row.doc_id for row in output_rows}
    assert {2, 3, 4, None} <= ids and not {5, 6} & ids
    assert {row.text for row in output_rows if row.doc_id == 4} == {LONG}
    assert len({row.text for row in output_rows if row.doc_id == 3}) == 1
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in output_rows
    )


def test_pipeline_handles_empty_tables(spark, folder_of):
    output_df = corpus_pipeline.run(spark, folder_of())
    assert output_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert output_df.collect() == []
