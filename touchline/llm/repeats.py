"""Deduplicate exact substrings across documents by suffix sorting over a prefix-free parse.

The parse follows Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A rolling
hash selects trigger strings, and each trigger ends a phrase. Every suffix of the corpus is then a
phrase suffix followed by a parse suffix. No phrase suffix is a prefix of another, so corpus
suffixes sort by the dictionary's suffix array, with ties broken by the parse's suffix array.
The suffixes of a phrase are sorted once, regardless of how often the phrase occurs.

Three properties let the job run in parallel:

* Triggers are closed syncmers (Edgar, 2021), so every minimum-length substring contains one. Equal
  substrings have the same first trigger, and phrases are sharded by their closing trigger.
* Suffixes only need to be sorted up to the minimum length. A parse suffix is therefore shuffled as
  the first few bytes of its next phrases, and no shard needs another shard's dictionary.
* A phrase whose trigger occurs in no other document cannot be part of a duplicate and is skipped.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix,
    sizes_to_offsets,
    reduce_over_runs,
    parent_indices,
    concat_ranges,
    mark_run_starts,
)
from touchline.llm.blocks import BLOCK_BYTES, Block, Blocks
from touchline.llm.frames import select_id_and_text
from touchline.llm.shards import RequestType
from touchline.llm.texts import TextBuffer

# The rolling hash reads four bytes as an integer and multiplies it by an odd constant.
_ROLLING_WINDOW_BYTES = 4
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MAX_ID = np.iinfo(np.int64).max
_REPEATS = "repeats"
_COVER_DTYPE = np.dtype([("lead", "i2"), ("trail", "i2"), ("doc", "i8")])
_RESULT_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 2 * 2**20,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns one row per input row: the id, ``n_bytes``, the maximal removed ``spans`` as
    end-exclusive byte offsets, and the ``kept`` bytes. Spans and kept bytes may start or end inside
    a multi-byte character.

    Texts are treated as UTF-8, and null texts as empty. Substrings are matched against the original
    input and never cross document boundaries. Rows with the same id are not deduplicated against
    each other, and null ids sort last. Texts are never truncated, and an empty input produces an
    empty result.

    Args:
        block_bytes: Bytes of text that a task parses at once.
        shard_bytes: Bytes of text whose shared phrases a task sorts at once.
        crowd: Skew threshold. A trigger that occurs more often is spread over all shards, one
            substring at a time. Like the two sizes, this affects the plan but not the result.
    """
    if not 8 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 8 and 4096")
    parser = PrefixFreeParser(min_bytes, crowd)
    blocks = Blocks.of(select_id_and_text(docs, id_column, text_column), block_bytes)
    with_counts = blocks.count(
        parser.trigger_hashes, blocks.text_bytes * parser.trigger_density
    )
    request_type = RequestType(
        _REPEATS, parser.entry_type, _COVER_DTYPE, parser.covers, "doc", np.minimum
    )
    with_coverage = with_counts.consult(
        request_type, parser.entries, blocks.text_bytes / shard_bytes
    )
    return with_coverage.map(parser.cut, _RESULT_SCHEMA).withColumnRenamed(
        "id", id_column
    )


class _BlockParse(NamedTuple):
    """A block's shared phrases in text order, and their deduplicated entries.

    A phrase consists of ``lead`` bytes followed by the trigger at ``start``. Together with the next
    ``trail`` bytes, it is an occurrence of the entry at index ``entry``. The last three fields have
    one value per entry.
    """

    start: np.ndarray
    lead: np.ndarray
    trail: np.ndarray
    doc: np.ndarray
    entry: np.ndarray
    example: np.ndarray
    first_doc: np.ndarray
    route: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Executor-side steps for removing duplicate substrings of at least ``length`` bytes."""

    length: int
    crowd: int

    @property
    def width(self) -> int:
        """The largest trigger width that guarantees a trigger in every ``length``-byte substring."""
        return (self.length + _ROLLING_WINDOW_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The number of bytes of a ``length``-byte substring outside its first trigger."""
        return self.length - self.width

    @property
    def trigger_density(self) -> float:
        return 2 / (self.width - _ROLLING_WINDOW_BYTES + 1)

    @property
    def entry_type(self) -> np.dtype:
        """The entry dtype: a trigger with its zero-padded lead and trail, and its minimum doc id."""
        text_field = ("text", "u1", self.width + 2 * self.reach)
        return np.dtype([text_field, ("lead", "i2"), ("trail", "i2"), ("doc", "i8")])

    def triggers(self, texts: TextBuffer) -> np.ndarray:
        """Return the start offsets of windows whose minimum rolling hash is their first or last."""
        hashes = texts.loads("<u4") * _ROLLING_HASH_MULTIPLIER
        last_offset = self.width - _ROLLING_WINDOW_BYTES
        minima, window_size = hashes, 1
        while window_size <= last_offset:
            step = min(window_size, last_offset + 1 - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        starts = np.flatnonzero(
            (hashes[: len(minima)] == minima) | (hashes[last_offset:] == minima)
        )
        return starts[starts + self.width <= texts.ends[texts.rows_at(starts)]]

    def trigger_hashes(self, block: Block) -> np.ndarray:
        texts = TextBuffer(block.rows["text"])
        starts = self.triggers(texts)
        return texts.hashes(starts, starts + self.width)

    def entries(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard keys and records of a block's distinct entries, for shards to sort."""
        texts = TextBuffer(block.rows["text"])
        parse = self._parse(block, texts)
        entries = np.empty(len(parse.example), self.entry_type)
        entries["lead"], entries["trail"] = (
            parse.lead[parse.example],
            parse.trail[parse.example],
        )
        entries["doc"] = parse.first_doc
        offsets = np.arange(-self.reach, self.length, dtype=np.int16)
        windows = sliding_window_view(
            np.pad(texts.data, (self.reach, self.length)), len(offsets)
        )
        in_entry = (offsets >= -entries["lead"][:, None]) & (
            offsets < self.width + entries["trail"][:, None]
        )
        entries["text"] = windows[parse.start[parse.example]] * in_entry
        return parse.route, entries

    def covers(self, entries: np.ndarray) -> np.ndarray:
        """Return each entry's first document and how much of it duplicates even earlier ones."""
        phrase_ids, suffix_ranks = self._sort_dictionary(entries)
        parse_ranks, prefix_classes = self._sort_parse(entries)
        _, unique_idx, inverse = distinct(phrase_ids * len(entries) + parse_ranks)
        first_doc = np.full(len(unique_idx), _MAX_ID)
        np.minimum.at(first_doc, inverse, entries["doc"])

        # Generate one corpus suffix per full-length substring of each distinct entry.
        min_lead = self.reach - entries["trail"][unique_idx]
        num_substrings = entries["lead"][unique_idx] - min_lead + 1
        entry_idx = parent_indices(num_substrings)
        lead = concat_ranges(min_lead, num_substrings)
        head = suffix_ranks[phrase_ids[unique_idx][entry_idx], lead]
        tail = parse_ranks[unique_idx][entry_idx]
        order = np.argsort(head * len(entries) + tail)
        entry_idx = entry_idx[order]
        lead = lead[order]
        head = head[order]
        tail = tail[order]

        # After sorting, suffixes that start with the same substring are adjacent.
        run_starts = mark_run_starts(head, prefix_classes[tail, self.reach - lead])
        is_duplicate = (
            reduce_over_runs(np.minimum, first_doc[entry_idx], run_starts)
            < first_doc[entry_idx]
        )
        coverage = np.empty(len(entries), _COVER_DTYPE)
        coverage["doc"] = first_doc[inverse]
        for side, extent in (("lead", lead), ("trail", self.reach - lead)):
            max_extent = np.full(len(unique_idx), -1)
            np.maximum.at(max_extent, entry_idx[is_duplicate], extent[is_duplicate])
            coverage[side] = max_extent[inverse]
        return coverage

    def cut(self, block: Block) -> pa.Table:
        """Merge a block's duplicate byte ranges into spans and remove them from its texts."""
        texts = TextBuffer(block.rows["text"])
        parse = self._parse(block, texts)
        coverage = block.answers(_REPEATS, parse.route)[parse.entry]
        is_later_doc = parse.doc > coverage["doc"]
        lead = np.where(is_later_doc, parse.lead, coverage["lead"])
        trail = np.where(is_later_doc, parse.trail, coverage["trail"])
        has_duplicate = lead >= 0
        depth = np.zeros(len(texts.data), np.int32)
        np.add.at(depth, (parse.start - lead)[has_duplicate], np.int32(1))
        np.add.at(
            depth, (parse.start + self.width + trail)[has_duplicate], np.int32(-1)
        )
        is_removed = np.cumsum(depth, out=depth) > 0

        spans = texts.runs(is_removed)
        text_starts = np.repeat(texts.starts, spans.counts)
        bounds = pa.StructArray.from_arrays(
            [spans.starts - text_starts, spans.ends - text_starts], ["start", "end"]
        )
        deduplicated_texts = [
            texts.data[start:end][~is_removed[start:end]].tobytes()
            for start, end in zip(texts.starts, texts.ends)
        ]
        return pa.table(
            {
                "id": block.rows["id"],
                "n_bytes": texts.ends - texts.starts,
                "spans": pa.ListArray.from_arrays(
                    sizes_to_offsets(spans.counts), bounds
                ),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )

    def _parse(self, block: Block, texts: TextBuffer) -> _BlockParse:
        start = self.triggers(texts)
        row, trigger_hash = texts.rows_at(start), texts.hashes(
            start, start + self.width
        )
        lead = np.minimum(np.diff(start, prepend=-1) - 1, start - texts.starts[row])
        trail = texts.ends[row] - start - self.width
        lead, trail = (
            np.minimum(side, self.reach).astype(np.int16) for side in (lead, trail)
        )
        num_substrings = np.maximum(lead + trail - self.reach + 1, 0)

        corpus_counts = block.counts(trigger_hash)
        _, inverse, row_counts = np.unique(
            trigger_hash + mix(row), return_inverse=True, return_counts=True
        )
        is_hot_key = corpus_counts > self.crowd
        num_splits = np.where(is_hot_key, num_substrings, num_substrings > 0) * (
            corpus_counts > row_counts[inverse]
        )
        start, row, trigger_hash, lead, trail, is_hot_key = (
            np.repeat(column, num_splits)
            for column in (start, row, trigger_hash, lead, trail, is_hot_key)
        )
        lead -= concat_ranges(0, num_splits)
        trail = np.where(is_hot_key, self.reach - lead, trail)

        content_hash = texts.hashes(start - lead, start + self.width + trail)
        content_hash += lead.astype(np.uint64) * GOLDEN_RATIO_64
        unique_hashes, unique_idx, entry_idx = distinct(content_hash)
        doc_ids = block.rows["id"].fill_null(_MAX_ID).to_numpy()[row]
        first_doc = np.full(len(unique_idx), _MAX_ID)
        np.minimum.at(first_doc, entry_idx, doc_ids)
        shard_keys = np.where(
            is_hot_key[unique_idx], unique_hashes, trigger_hash[unique_idx]
        )
        return _BlockParse(
            start, lead, trail, doc_ids, entry_idx, unique_idx, first_doc, shard_keys
        )

    def _sort_dictionary(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's phrase id, and phrase suffix ranks indexed by phrase id and lead."""
        phrase_ids, unique_idx = _rank_rows(
            entries["text"][:, : self.length], entries["lead"]
        )
        dictionary = np.pad(
            entries["text"][unique_idx, : self.length], ((0, 0), (0, self.reach))
        )
        num_suffixes = entries["lead"][unique_idx] + 1
        phrase_idx = parent_indices(num_suffixes)
        lead = concat_ranges(0, num_suffixes)
        # The suffixes are prefix-free, so zero padding never affects the sort order.
        suffixes = sliding_window_view(dictionary, self.length, axis=1)[
            phrase_idx, self.reach - lead
        ]
        ranks = np.zeros((len(unique_idx), self.reach + 1), np.int64)
        ranks[phrase_idx, lead], _ = _rank_rows(suffixes)
        return phrase_ids, ranks

    def _sort_parse(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the parse suffix after each entry, and a table of prefix classes.

        In this ``[rank, depth]`` table, suffixes that match for ``depth`` bytes past their trigger
        have the same class.
        """
        ranks, unique_idx = _rank_rows(
            entries["text"][:, self.reach :], entries["trail"]
        )
        sorted_rows = entries["text"][unique_idx, self.reach :]
        differs = np.logical_or.accumulate(sorted_rows[1:] != sorted_rows[:-1], axis=1)[
            :, self.width - 1 :
        ]
        return ranks, np.pad(
            np.cumsum(differs, axis=0, dtype=np.int32), ((1, 0), (0, 0))
        )


def _rank_rows(
    rows: np.ndarray, sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of byte rows by content and then size, and one row index per rank."""
    if sizes is not None:
        rows = np.hstack([rows, sizes.astype(">u2")[:, None].view(np.uint8)])
    _, unique_idx, ranks = distinct(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    )
    return ranks, unique_idx
