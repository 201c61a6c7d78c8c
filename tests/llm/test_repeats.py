"""Tests for both substring deduplication methods and the suffix array against naive references."""

import os.path
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import arrays
from riskloom.llm.collection_bwt import RoundFiles, suffix_array
from riskloom.llm.passages import (
    RETAINED_RUNS_SCHEMA,
    WordWindows,
    remove_duplicate_passages,
)
from riskloom.llm.suffix_array_dedup import remove_later_occurrences
from riskloom.llm.suffix_tree_dedup import partition_by_prefix, remove_repeated_windows
from tests.llm.samples import documents, edge_case_rows, prose, collect_records


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab\0é", max_size=12), min_size=1, max_size=12),
    st.sampled_from([1, 3, 300]),
    st.integers(1, 40),
)
def test_column_wise_suffix_array_is_sorted(
    tmp_path_factory, strings, depth, block_rows
):
    rounds_dir = tmp_path_factory.mktemp("rounds")
    data, offsets = arrays.raw_bytes(pa.array(strings))
    with RoundFiles(str(rounds_dir), block_rows) as files:
        positions, lcp_lengths = suffix_array(data, offsets, depth, files)
    suffixes = sorted(
        (bytes(data[pos:end]), pos)
        for start, end in pairwise(offsets)
        for pos in range(start, end)
    )
    texts = [text for text, _ in suffixes]
    assert positions.tolist() == [pos for _, pos in suffixes]
    assert lcp_lengths.tolist() == [
        min(depth, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *texts], texts)
    ]
    assert not list(rounds_dir.iterdir())


def repetitive_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = prose(1, 60)
    line = prose(2, 16)
    rows = [
        (i, f"{prose(100 + i, 30)} {line}\n{prose(200 + i, 30)}") for i in range(25)
    ]
    rows += [
        (50 - i, f"{prose(300 + i, i)}\t{passage} {prose(400 + i, 3)}")
        for i in range(12)
    ]
    rows += [(60 + i, " ".join(rng.choices("ab", k=150))) for i in range(6)]
    rows += [(70, "a" * 400), (71, "ho " * 90), (72, "ü€😀 " * 50), (73, passage[:99])]
    rows += [(-5, f"{prose(3, 80_000)} {prose(4, 40)} x {prose(4, 40)}")]
    return rows + edge_case_rows(prose(5, 50))


def mask_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


@pytest.mark.parametrize(("length", "max_group"), [(100, 20_000), (21, 4)])
def test_removes_later_occurrences_of_duplicate_substrings(spark, length, max_group):
    rows = repetitive_rows()
    seen = set()
    expected = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data, removed = (text or "").encode(), set()
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removed.update(range(pos, pos + length))
            seen.add(data[pos : pos + length])
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        expected[doc_id, text] = [
            doc_id,
            len(data),
            mask_to_spans(removed),
            retained_bytes,
        ]
    actual = collect_records(
        remove_later_occurrences(documents(spark, rows), length, max_group)
    )
    assert sorted(repr(list(row.values())) for row in actual) == sorted(
        repr(expected[row]) for row in rows
    )


@pytest.mark.parametrize(("length", "max_group"), [(35, 10_000), (11, 4)])
def test_removes_all_occurrences_of_duplicate_word_windows(spark, length, max_group):
    rows, expected = repetitive_rows(), []
    tokenized = [(doc_id, tuple((text or "").split())) for doc_id, text in rows]
    counts = Counter(
        words[pos : pos + length]
        for _, words in tokenized
        for pos in range(len(words) - length + 1)
    )
    for doc_id, words in tokenized:
        starts = [
            pos for pos in range(len(words)) if counts[words[pos : pos + length]] > 1
        ]
        removed = {pos + offset for pos in starts for offset in range(length)}
        retained_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append([doc_id, len(words), mask_to_spans(removed), retained_text])
    actual = collect_records(
        remove_repeated_windows(documents(spark, rows), length, max_group)
    )
    assert sorted(repr(list(row.values())) for row in actual) == sorted(
        map(repr, expected)
    )


def test_line_shared_by_all_documents_does_not_skew_prefix_partitions(spark):
    rows = [
        (i, f"{prose(i, 10)} {prose(999, 8)} {prose(500 + i, 10)}") for i in range(200)
    ]
    windows, max_sizes = WordWindows(10, 4), []

    def record_max_size(passages, limit):
        sizes_df = (
            partition_by_prefix(passages, windows, limit).groupBy("prefix").count()
        )
        max_sizes.append(max(row["count"] for row in sizes_df.collect()))
        return spark.createDataFrame([], RETAINED_RUNS_SCHEMA)

    remove_duplicate_passages(
        documents(spark, rows), windows, record_max_size, max_group=10
    )
    assert max_sizes[0] <= 10


@pytest.mark.parametrize("remove", [remove_later_occurrences, remove_repeated_windows])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).count() == 0
