"""Tests for language identification, including accuracy on held-out documents."""

import zlib

import pytest

from riskloom.llm.language_id import (
    drop_rejected,
    detect_language,
    train_language_model,
)
from riskloom.llm.queries import language_id, read_corpus_table
from tests.llm.samples import documents, edge_case_rows, prose

SCHEMA = "doc_id bigint, text string, lang string"
# Three synthetic languages.
ALPHABETS = {"aa": "aeiklmnot", "bb": "aeiubdgrs", "cc": "абвгдеиок"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, prose(i, 80, ALPHABETS[lang]), lang)
        for i in range(40)
        for lang in ALPHABETS
    ]
    rows += [(1, None, "dd"), (2, "123", "dd"), (None, "unlabelled", None), rows[0]]
    return train_language_model(documents(spark, rows, SCHEMA), max_examples=100)


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    labels = read_corpus_table(spark, small_dir, "documents").select("doc_id", "lang")
    rows = language_id(spark, small_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = sum(row.lang == row.lang_pred for row in held_out) / len(held_out)
    assert accuracy >= 0.97
    assert sum(row.score for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.05
    )
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_predictions_on_edge_case_texts(spark, model):
    mixed_text = (
        f"{prose(1, 50_000, ALPHABETS['aa'])} {prose(2, 150_000, ALPHABETS['bb'])}"
    )
    texts = [
        None,
        "",
        "12 — 34 ²",
        mixed_text,
        prose(9, 30, "αβγδεζηθ"),
        prose(9, 30, "АБВГД"),
    ]
    result = (
        documents(spark, enumerate(texts))
        .select("doc_id", detect_language(model))
        .sort("doc_id")
    )
    predictions = [row[1] for row in result.collect()]
    assert model.languages == list(ALPHABETS)
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert predictions[3].lang_pred == "bb"
    assert predictions[4].rejected and predictions[4].lang_pred in ALPHABETS
    assert predictions[5].lang_pred == "cc" and not predictions[5].rejected


def test_drops_rejected_rows_and_preserves_schema(spark, model):
    text = prose(77, 40, ALPHABETS["aa"])
    df = documents(spark, [row for row in edge_case_rows(text) if row[0] != 904])
    accepted_df = drop_rejected(df, model)
    assert accepted_df.dtypes == df.dtypes
    assert [row.text for row in accepted_df.collect()] == [text] * 3


def test_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    assert train_language_model(documents(spark, [], SCHEMA)) is None
    assert (
        train_language_model(documents(spark, [(1, "a", None), (2, "7", "aa")], SCHEMA))
        is None
    )
    assert documents(spark, [(1, "a")]).select(detect_language(None)).first()[0] == (
        "und",
        0.0,
        False,
    )
    accepted_df = drop_rejected(documents(spark, [(1, "a"), (2, "7"), (3, None)]), None)
    assert [row.doc_id for row in accepted_df.collect()] == [1]
