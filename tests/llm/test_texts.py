import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.prose import split_words
from touchline.llm.frames import collect_bounded_sample, store
from touchline.llm.texts import TextBuffer, chunk_slices


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\t\n\0 😀", max_size=40)))
def test_words_are_split_and_hashed_by_bytes(texts):
    buffer = TextBuffer(pa.array(["sliced off", *texts], pa.string())[1:])
    words = buffer.words()
    actual_words = [
        buffer.data[start:end].tobytes().decode() for start, end in zip(*words[:2])
    ]
    assert actual_words == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = buffer.hashes(words.starts, words.ends).tolist()
    assert (
        len(set(hashes))
        == len(set(actual_words))
        == len(set(zip(hashes, actual_words)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300)), st.integers(1, 200))
def test_chunks_cover_every_row_within_size_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_slices(np.array(sizes, int), limit)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


def test_sample_is_bounded_and_independent_of_partitioning(documents):
    docs_df = documents([(i % 90, "x" * (i % 90)) for i in range(200)] + [(0, None)])
    sample = collect_bounded_sample(docs_df, max_rows=50, max_bytes=600)
    assert 500 < sum(len(text or "") for text in sample["text"].to_pylist()) <= 600
    assert sample.equals(
        collect_bounded_sample(docs_df.repartition(7), max_rows=50, max_bytes=600)
    )
    assert len(collect_bounded_sample(docs_df, max_rows=5, max_bytes=10_000)) == 5
    assert len(collect_bounded_sample(docs_df, max_rows=500, max_bytes=10_000)) == 91


def test_store_leaves_session_config_unchanged(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    stored_df = store(spark.range(10).repartition(2))
    assert spark.conf.get(config_key) == original_value
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )
