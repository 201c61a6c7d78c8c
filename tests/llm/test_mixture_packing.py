"""Tests for sequence packing: lossless round trips, per-sequence mixture and scheduling."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.mixture_packing import (
    RoundRobinSchedule,
    pack_mixture,
    assemble_sequences,
)
from riskloom.llm.queries import PACKING_VOCABULARY, mixture_packing
from riskloom.llm.tokens import read_vocabulary, make_text_encoder
from tests.llm.samples import documents, edge_case_rows, prose, collect_records

SCHEMA = "doc_id bigint, text string, source string"
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "'s",
    "ΟΣ",
    "İ",
    "<|endoftext|>",
    "a",
    "12",
]
EDGE_CASE_FRAGMENTS += ["J", "\u030c", "ÀÞßÿ", "×", ".", '!")', "'", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, PACKING_VOCABULARY)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "byte_bpe_50k.json"])
def encoders(spark, request):
    tokenizer_json = read_vocabulary(spark, request.param)
    return make_text_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    ids, counts = encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("grain", [1, 7])
def test_schedule_matches_deficit_round_robin(grain):
    weights, window = [9, 4, 2, 1], 50
    schedule = RoundRobinSchedule(
        np.full(4, 10_000), np.array(weights, dtype=float), window, grain
    )
    deficits, emitted = [Fraction(0)] * 4, [0] * 4
    for round_no in range(60):
        for queue, weight in enumerate(weights):
            assert schedule.turn_start(np.array([round_no]), np.array([queue])) == sum(
                emitted
            )
            deficits[queue] += Fraction(window * weight, sum(weights))
            n_tokens = deficits[queue] // grain * grain
            deficits[queue] -= n_tokens
            emitted[queue] += n_tokens


@pytest.mark.parametrize("grain", [1, 7, 1000])
def test_schedule_skips_empty_turns_for_rare_source_in_large_corpus(grain):
    sizes = np.array([10**13, 500, 3 * 10**9])
    schedule = RoundRobinSchedule(sizes, sizes.astype(float), 4096, grain)
    starts, ends, queues = np.array(
        [[3, 90_000, 0], [0, 200, 1], [200, 500, 1], [5, 4_000, 2]]
    ).T
    rounds, row_indices = schedule.turns(starts, ends, queues)
    for i, positions in enumerate(map(np.arange, starts, ends)):
        token_rounds = schedule.round_of(positions, np.full(len(positions), queues[i]))
        assert rounds[row_indices == i].tolist() == np.unique(token_rounds).tolist()


@pytest.mark.parametrize(
    ("weights", "grain"),
    [
        (None, 1),
        ({"a": 1, "b": 5, None: 0.1}, 90),
        ({"a": 1, "b": 0.004, None: 0.01}, 1),
    ],
)
def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary, weights, grain):
    texts = [(i, prose(i, 5 * i)) for i in range(30)] + [(30, prose(30, 20_000))]
    rows = [
        (*row, ["a", "b", None][n % 3])
        for n, row in enumerate(texts + edge_case_rows("Hi there"))
    ]
    chunks = pack_mixture(
        documents(spark, rows, SCHEMA), vocabulary, 2, 64, weights, grain
    )
    tokenizer = Tokenizer.from_str(vocabulary)
    actual = Counter()
    stream = bytearray()
    for chunk in collect_records(chunks.orderBy("sequence_id", "offset")):
        assert 4 * (chunk["sequence_id"] * 64 + chunk["offset"]) == len(stream)
        assert 0 < chunk["length"] == len(chunk["ids"]) // 4 <= 64 - chunk["offset"]
        stream += chunk["ids"]
        indexed_ids = enumerate(
            np.frombuffer(chunk["ids"], "<u4").tolist(), chunk["start"]
        )
        actual.update(
            (chunk["doc_id"], chunk["source"], *token) for token in indexed_ids
        )
    assert actual == Counter(
        (doc_id, source, *token)
        for doc_id, text, source in rows
        for token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        )
    )
    sequences = collect_records(assemble_sequences(chunks).orderBy("sequence_id"))
    assert b"".join(row["ids"] for row in sequences) == stream


def test_sequences_match_target_mixture_regardless_of_partitioning(spark, vocabulary):
    df = documents(spark, [(i, prose(i, 100), "abc"[i % 3]) for i in range(60)], SCHEMA)
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    chunks, repartitioned_chunks = (
        collect_records(
            pack_mixture(input_df, vocabulary, 2, 128, weights).orderBy(
                "sequence_id", "offset"
            )
        )
        for input_df in (df, df.repartition(5, "text"))
    )
    assert chunks == repartitioned_chunks
    token_counts = defaultdict(Counter)
    for chunk in chunks:
        token_counts[chunk["sequence_id"]][chunk["source"]] += chunk["length"]
    last_seq_with_a = max(
        seq_id for seq_id in token_counts if token_counts[seq_id]["a"]
    )
    for seq_id in range(last_seq_with_a - 1):
        assert all(
            abs(token_counts[seq_id][source] - 128 * share) <= 3
            for source, share in weights.items()
        )
    assert abs(token_counts[last_seq_with_a + 2]["b"] - 96) <= 3


def test_missing_source_weight_raises_and_empty_input_returns_no_rows(
    spark, vocabulary
):
    with pytest.raises(ValueError, match="positive weight"):
        pack_mixture(
            documents(spark, [(1, "x", "a")], SCHEMA), vocabulary, 2, weights={"b": 1}
        )
    assert pack_mixture(documents(spark, [], SCHEMA), vocabulary, 2).count() == 0


def test_checksums_match_reference_token_ids(spark, tiny_dir, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        for row in collect_records(pq.read_table(f"{tiny_dir}/documents.parquet"))
    }
    chunks = mixture_packing(spark, tiny_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for chunk in chunks:
        token_ids = np.array(ids_by_doc[chunk.doc_id], dtype="<u4")
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
