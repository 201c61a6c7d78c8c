"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import re

from riskloom.llm.credentials import find_secrets, redact_secrets
from riskloom.llm.queries import secret_scan
from tests.llm.samples import documents, edge_case_rows, prose
from tests.support import get_physical_plan

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp/ForTheTests0nly+xYz123456789"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def test_strong_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        ": ",
        "=",
        "'",
        " ",
        "\n\n",
        "😀é",
        "abc123",
        "f" * 12,
    ]
    fragments += [FAKE_ACCESS_KEY, "AKIA"]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    rows += edge_case_rows(f"token={'a' * 30}")
    rows.append((300, f"{prose(1, 100_000)} " + "é token = abcdef " * 5_000))
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, match.end())
            for rank, (_, pattern, group, min_length) in enumerate(STRONG_RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(
            f"{STRONG_RULES[rank][0]}:{start}:{end}" for start, rank, end in spans
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_scan(spark, str(tmp_path)).drop("spans").collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, expected))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f"😀 user=ann Token = '{'a' * 24}'")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_scan(spark, str(tmp_path)).first()
    base_spans = "assign:11:44,hex:20:44"
    assert actual.spans == f"login:7:10,{base_spans}"
    assert actual.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"note: {FAKE_SECRET}": [],
        f"see https://video.example/watch?v={FAKE_SECRET}": [],
        "[a]\nuser = ann\n[b]\npwd = h0rse": [],
        "user = ann\nhost = db.example": [],
        "😀 user = ann\npwd = h0rse": [("login", "ann"), ("passphrase", "h0rse")],
        "host: db.test:5432 token=abcdef": [
            ("endpoint", "db.test:5432"),
            ("assign", "abcdef"),
        ],
        "pg://ann:h0rse@db.example/x": [
            ("login", "ann"),
            ("passphrase", "h0rse"),
            ("endpoint", "db.example"),
        ],
    }
    texts = list(cases)
    result = find_secrets(documents(spark, enumerate(texts)))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    for doc_id, spans in result.collect():
        text = texts[doc_id]
        assert [(span.kind, text[span.start : span.end]) for span in spans] == cases[
            text
        ]
        assert all(span.linked == (len(spans) > 1) for span in spans)


def test_redaction_masks_only_secret_spans(spark):
    text = f"\ufeff😀 token = '{'ab' * 20}' and {FAKE_ACCESS_KEY}"
    rows = [(*row, 7) for row in edge_case_rows(text)]
    df = documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    redacted_df = redact_secrets(df)
    expected_text = "\ufeff😀 token = '[REDACTED]' and [REDACTED]"
    assert redacted_df.dtypes == df.dtypes
    assert sorted(repr(tuple(row)[:3]) for row in redacted_df.collect()) == sorted(
        repr((row[0], expected_text, len(expected_text)) if row[1] == text else row)
        for row in rows
    )
    empty_df = documents(spark, [])
    assert redact_secrets(empty_df).count() == find_secrets(empty_df).count() == 0
