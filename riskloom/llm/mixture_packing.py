"""Pack documents into training windows that each contain a target mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese 1996). In
each round, a queue is credited with its share of one window and emits as many whole tokens as its
credit covers. The remainder is its deficit, which carries over to the next round.

A queue's cumulative output depends only on its total credit, so a task can resume the schedule at
any round with the deficits left by all earlier windows and partitions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct, xxhash64

from riskloom.llm import arrays
from riskloom.llm.corpus import materialize, sanitize_text
from riskloom.llm.tokens import ID_DTYPE, make_text_encoder
from riskloom.runtime import collect_bounded

MAX_SOURCES = 100_000

_TOKENS_PER_SHARD = 4_000_000
_MIN_SHARD_BITS = 10
_SCHEDULE_CELLS = 1 << 14
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A schedule for queues of ``sizes`` tokens that emit in multiples of ``grain`` tokens."""

    sizes: np.ndarray
    weights: np.ndarray
    window: int
    grain: int = 1

    @cached_property
    def _phases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Drained tokens, active weight and phase end offset, indexed by number of empty queues."""
        order = np.argsort(self.sizes / self.weights, kind="stable")
        sizes = self.sizes[order]
        weights = self.weights[order]
        drained_tokens = np.cumsum(sizes) - sizes
        active_weight = np.cumsum(weights[::-1])[::-1]
        return (
            drained_tokens,
            active_weight,
            drained_tokens + sizes / weights * active_weight,
        )

    def credit(self, rounds: np.ndarray) -> np.ndarray:
        """Return credit per unit weight after ``rounds``, redistributing that of empty queues."""
        drained_tokens, active_weight, phase_ends = self._phases
        total_credit = rounds * self.window
        n_empty = np.searchsorted(phase_ends[:-1], total_credit)
        credit = (total_credit - drained_tokens[n_empty]) / active_weight[n_empty]
        return np.where(total_credit < self.sizes.sum(), credit, np.inf)

    def sent(self, rounds: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` (credit - deficit)."""
        return self._covered(self.credit(rounds), queue)

    def _covered(self, credit: np.ndarray, queue: np.ndarray | slice) -> np.ndarray:
        n_tokens = np.floor(credit * self.weights[queue] / self.grain) * self.grain
        return np.minimum(n_tokens, self.sizes[queue]).astype(np.int64)

    def round_of(self, token_offset: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at ``token_offset``."""
        rounds = np.zeros(len(token_offset), dtype=np.int64)
        for bit in reversed(range(int(self.sizes.sum() // self.window).bit_length())):
            candidate = rounds | 1 << bit
            rounds = np.where(
                self.sent(candidate, queue) <= token_offset, candidate, rounds
            )
        return rounds

    def turns(self, start: np.ndarray, end: np.ndarray, queue: np.ndarray):
        """Return the rounds that emit each range of a queue's tokens, and each round's range index.

        A small queue is idle in most rounds, so its turns are derived from its blocks of ``grain``
        tokens instead. Either way, a range has no more turns than tokens, regardless of corpus size.
        """
        first_round = self.round_of(start, queue)
        first_block = start // self.grain
        n_rounds = self.round_of(end - 1, queue) - first_round + 1
        n_blocks = (end - 1) // self.grain - first_block + 1
        n_turns = np.minimum(n_rounds, n_blocks)
        row = arrays.segment_ids(n_turns)
        step = arrays.concat_ranges(0, n_turns)
        rounds = first_round[row] + step
        is_sparse = (n_blocks < n_rounds)[row]
        token_offsets = (first_block[row] + step) * self.grain
        rounds[is_sparse] = self.round_of(
            token_offsets[is_sparse], queue[row[is_sparse]]
        )
        is_new = arrays.changes(row, rounds)
        return rounds[is_new], row[is_new]

    def turn_start(self, rounds: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Return the global token offset at which a queue's turn starts in the given round."""
        all_queues = np.arange(len(self.sizes))
        starts = np.empty(len(rounds), dtype=np.int64)
        before = self.credit(rounds)[:, None]
        after = self.credit(rounds + 1)[:, None]
        for chunk in arrays.slice_by_budget(
            np.full(len(rounds), len(all_queues)), _SCHEDULE_CELLS
        ):
            credit = np.where(
                all_queues < queue[chunk, None], after[chunk], before[chunk]
            )
            starts[chunk] = self._covered(credit, slice(None)).sum(axis=1)
        return starts


def pack_mixture(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    grain: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill windows of ``window`` tokens with a source mixture.

    Each document is tokenized with ``vocabulary`` (the contents of a ``tokenizers`` file) and
    terminated with ``end_id``. ``weights`` maps every ``source`` to a positive target proportion.
    It defaults to each source's share of all tokens, which keeps the mixture constant to the end.
    With custom weights, an exhausted source's share is redistributed to the others. A larger
    ``grain`` produces longer pieces and a mixture that averages out over several windows. Increase
    it for hundreds of sources, or rare ones are split into single tokens. Each queue is shuffled
    using ``seed``.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, ``sequence_id``, ``offset`` and ``ids`` (32-bit
    little-endian). Only the last window can be partial, and the result is independent of input
    partitioning.

    A null or empty text yields only ``end_id``, and a long text spans multiple windows. A null
    source gets its own queue. Every row is packed, even if its ID is null or duplicated. Other
    columns are ignored, and empty input produces empty output. Raises an error if there are more
    than ``MAX_SOURCES`` sources.
    """
    if window < 1 or grain < 1:
        raise ValueError("window and grain must be positive")
    texts = documents.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        sanitize_text().alias("text"),
    ).withColumn("lot", xxhash64(lit(seed), "doc_id", "text"))
    encoded = texts.mapInArrow(
        partial(_encode, vocabulary, end_id),
        "doc_id bigint, source string, lot bigint, doc_tokens bigint, ids binary",
    )
    encoded = materialize(encoded, "tokens")

    totals = encoded.groupBy("source").agg(F.sum("doc_tokens"))
    tokens_by_source = dict(collect_bounded(totals, MAX_SOURCES, "sources"))
    sources = sorted(tokens_by_source, key=lambda source: (source is None, source))
    sizes = np.array([tokens_by_source[source] for source in sources], dtype=np.int64)
    target_weights = tokens_by_source if weights is None else weights
    queue_weights = np.array(
        [target_weights.get(source, 0) for source in sources], dtype=float
    )
    if not np.all(np.isfinite(queue_weights) & (queue_weights > 0)):
        raise ValueError("every source needs a positive weight")
    schedule = RoundRobinSchedule(sizes, queue_weights, window, grain)
    with_offsets = _with_queue_offset(encoded, int(sizes.max(initial=0)))
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, schedule, sources), _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and ``ids``."""
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )


def _encode(vocabulary: str, end_id: int, batches) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in arrays.rebatch_by_bytes(batches, 2 << 20):
        encode = encode or make_text_encoder(vocabulary)
        ids, counts = encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        rows = batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(counts + 1)
        )
        yield rows.append_column(
            "ids", arrays.binary_column(ids, arrays.lengths_to_offsets(counts + 1))
        )


def _with_queue_offset(encoded: DataFrame, max_queue_tokens: int) -> DataFrame:
    """Add ``queued``, each document's token offset within its source's queue.

    Each queue is ordered by the ``lot`` hash and sharded by its top bits, so a large source is
    spread over many tasks. Per-shard totals carry the running sum across shards.
    """
    shard_bits = max(
        _MIN_SHARD_BITS, (max_queue_tokens // _TOKENS_PER_SHARD).bit_length()
    )
    shard = struct("source", shiftright("lot", 64 - shard_bits).alias("number"))
    sharded = encoded.withColumn("shard", shard)
    frame = Window.unboundedPreceding, Window.currentRow
    queue_window = (
        Window.partitionBy("shard.source").orderBy("shard.number").rowsBetween(*frame)
    )
    shard_window = (
        Window.partitionBy("shard").orderBy("lot", "doc_id").rowsBetween(*frame)
    )
    shard_offsets = (
        sharded.groupBy("shard")
        .agg(F.sum("doc_tokens").alias("size"))
        .select(
            "shard", (F.sum("size").over(queue_window) - col("size")).alias("earlier")
        )
    )
    queue_offset = (
        col("earlier") + F.sum("doc_tokens").over(shard_window) - col("doc_tokens")
    )
    return sharded.join(shard_offsets, "shard").select(
        "doc_id", "source", "doc_tokens", "ids", queue_offset.alias("queued")
    )


def _split_into_pieces(
    schedule: RoundRobinSchedule, sources: list, batches
) -> Iterator[pa.RecordBatch]:
    sources = pa.array(sources, pa.string())
    for batch in arrays.rebatch_by_bytes(batches, 4 << 20, ["ids"]):
        queue = pc.index_in(batch["source"], sources).to_numpy()
        doc_start = batch["queued"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        doc_end = doc_start + doc_tokens

        # Split each document into one span per turn in which its queue emits part of it.
        rounds, row = schedule.turns(doc_start, doc_end, queue)
        sent = schedule.sent(rounds, queue[row])
        queue_pos = np.maximum(sent, doc_start[row])
        size = (
            np.minimum(schedule.sent(rounds + 1, queue[row]), doc_end[row]) - queue_pos
        )
        global_pos = schedule.turn_start(rounds, queue[row]) + queue_pos - sent

        # Split each span into one piece per window it overlaps.
        first_window = global_pos // schedule.window
        n_windows = np.where(
            size > 0, (global_pos + size - 1) // schedule.window - first_window + 1, 0
        )
        span = arrays.segment_ids(n_windows)
        sequence_id = arrays.concat_ranges(first_window, n_windows)
        piece_pos = np.maximum(global_pos[span], sequence_id * schedule.window)
        length = (
            np.minimum((global_pos + size)[span], (sequence_id + 1) * schedule.window)
            - piece_pos
        )
        ids = arrays.raw_bytes(batch["ids"])[0].view(ID_DTYPE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row[span]),
                "source": batch["source"].take(row[span]),
                "start": (queue_pos - doc_start[row] - global_pos)[span] + piece_pos,
                "length": length,
                "doc_tokens": doc_tokens[row[span]],
                "sequence_id": sequence_id,
                "offset": piece_pos % schedule.window,
                "ids": arrays.binary_column(ids, arrays.lengths_to_offsets(length)),
            }
        )
