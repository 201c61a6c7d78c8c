"""Tests for inverted-index phrase and proximity search, checked against a brute-force scan."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm.decontamination import measure_contamination, drop_contaminated
from riskloom.llm.inverted_index import build_index, search
from tests.llm.samples import documents, edge_case_rows, prose

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_matches(
    text: str | None, item: str | None, window: int | None, slop: int = 0
) -> set[int]:
    doc_words = tokenize(text)
    item_words = tokenize(item)
    matched_positions = set()
    ngram_size = min(len(item_words), window or len(item_words))
    for item_start in range(len(item_words) - ngram_size + 1 if item_words else 0):
        for start in (
            pos for pos, word in enumerate(doc_words) if word == item_words[item_start]
        ):
            n_matched = 0
            for pos, word in enumerate(
                doc_words[start : start + ngram_size + slop], start
            ):
                n_matched += word == item_words[item_start + n_matched]
                if n_matched == ngram_size:
                    matched_positions.update(range(start, pos + 1))
                    break
    return matched_positions


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (None, 0), (4, 2), (None, 3)])
def test_search_matches_brute_force_scan(spark, window, slop):
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.choices("aaabbcdE", k=rng.randint(0, 60)))) for i in range(40)
    ]
    items = [
        (i, "-".join(rng.choices("abcdef", k=rng.randint(1, 7)))) for i in range(25)
    ]
    index = build_index(documents(spark, rows), segment_bytes=500)
    actual = search(
        index, documents(spark, items, ITEM_SCHEMA), window, slop, block_bytes=120
    ).collect()
    assert Counter(
        (row.doc_id, row.item_id, pos)
        for row in actual
        for pos in range(row.start, row.end)
    ) == Counter(
        (doc_id, str(item_id), pos)
        for doc_id, text in rows
        for item_id, item in items
        for pos in reference_matches(text, item, window, slop)
    )


def test_decontamination_handles_edge_case_rows(spark):
    question = prose(1, 25)
    items = [(10, question), (9, question), (9, "Two Words")]
    items += [(None, "another"), (3, None), (4, "?!")]
    rows = [
        (1, f"{prose(2, 100_000)} {question.title()}"),
        (2, prose(1, 9)),
        (3, "two,\nWORDS"),
    ]
    rows += [(4, "words"), (5, f"{prose(1, 10)} x"), *edge_case_rows(f"x {question} y")]
    expected = []
    for doc_id, text in rows:
        matches = [
            (str(item_id or ""), reference_matches(text, item, 10))
            for item_id, item in items
        ]
        n_hit = len(set().union(*(positions for _, positions in matches)))
        matched_ids = sorted({item_id for item_id, positions in matches if positions})
        expected.append((doc_id, len(tokenize(text)), n_hit, *matched_ids))
    df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEM_SCHEMA)
    actual = measure_contamination(df, benchmark_df).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, *row["items"]) for row in actual]
    assert Counter(actual) == Counter(expected)

    clean_df = drop_contaminated(df, benchmark_df)
    assert clean_df.dtypes == df.dtypes
    expected_ids = [doc_id for doc_id, _, n_hit, *_ in expected if not n_hit]
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(expected_ids)


def test_empty_tables(spark):
    assert (
        measure_contamination(
            documents(spark, []), documents(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    df = documents(spark, [(1, "a"), (2, None)])
    assert drop_contaminated(df, documents(spark, [], ITEM_SCHEMA)).count() == 2
