"""Format chosen and rejected conversations as a shared prompt and two loss-masked completions."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from riskloom.llm import arrays
from riskloom.llm.corpus import materialize, sanitize_text

# Pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encode large turns in chunks: the pre-tokenizer overflows on much longer runs of one character.
_CHARS_PER_CALL = 100_000
_PAIR_BATCH_SIZE = 256
_SCHEMA = (
    "conv_id bigint, part bigint, n_prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``<start>role\\ntext<end>\\n``.

    The start and end special tokens are assigned the first two unused token ids.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def encoding(self, vocabulary: str) -> tiktoken.Encoding:
        """Build a tokenizer from the contents of a rank file, adding the special tokens."""
        lines = map(str.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {self.start: len(ranks), self.end: len(ranks) + 1}
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def union_preference_turns(chosen_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union chosen and rejected turns into the input schema of :func:`format_preferences`."""
    columns = ("conv_id", "turn", "role", "text")
    labeled_df = chosen_df.select(*columns, lit(True).alias("is_chosen"))
    return labeled_df.union(rejected_df.select(*columns, lit(False)))


def format_preferences(
    turns_df: DataFrame,
    vocabulary: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build preference pairs from turns (``conv_id``, ``is_chosen``, ``turn``, ``role``, ``text``).

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``.
    The remaining turns become ``chosen`` and ``rejected``. All three have an ``_ids`` column
    tokenized with ``vocabulary``, the contents of a ``tiktoken`` rank file. Each completion also
    has a ``_mask`` column that is true for the text and end token of trained roles.
    ``is_trainable`` is true when both masks select at least one token. Special token strings
    inside a text are encoded as ordinary text.

    Each pair normally produces one row with ``part`` 0. To bound row size, turns numbered
    ``turns_per_part`` or higher go into additional parts, whose columns continue the previous
    part. When both sides are in the same file, map-side aggregation greatly reduces the shuffle.

    A null role or text is treated as empty, null turn numbers sort first, and a turn with a null
    ``is_chosen`` belongs to both sides. Identical rows are deduplicated, and ties on turn number
    are broken by role and text. Null ids form a single conversation. A side that is missing or is
    a prefix of the other has an empty completion. Long texts are not truncated. Other columns are
    ignored, and empty input returns an empty result.
    """
    turns_df = _assign_part_numbers(turns_df, turns_per_part)
    matches = expr("array_append(zip_with(chosen, rejected, (a, b) -> a <=> b), false)")
    n_shared = when(col("has_forked"), 0).otherwise(array_position(matches, False) - 1)
    n_prompt_turns = col("n_prompt_turns")
    split_df = (
        _group_turns_by_part(turns_df)
        .join(_find_diverged_parts(turns_df), ["pair", "part"], "left")
        .withColumn("n_prompt_turns", n_shared.cast("int"))
        .select(
            "pair.conv_id",
            "part",
            n_prompt_turns,
            F.slice("chosen", 1, n_prompt_turns).alias("prompt"),
            F.slice("chosen", n_prompt_turns + 1, size("chosen")).alias("chosen"),
            F.slice("rejected", n_prompt_turns + 1, size("rejected")).alias("rejected"),
        )
    )
    is_trainable = array_contains("chosen_mask", True) & array_contains(
        "rejected_mask", True
    )
    rendered_df = split_df.mapInArrow(
        partial(_render_pairs, template, vocabulary), _SCHEMA
    )
    return rendered_df.withColumn("is_trainable", is_trainable)


def _assign_part_numbers(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    turn = col("turn").cast("bigint")
    return turns_df.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("pair"),
        floor(greatest(turn, lit(0)) / turns_per_part).alias("part"),
        col("is_chosen").cast("boolean"),
        turn,
        struct(
            sanitize_text("role").alias("role"), sanitize_text().alias("text")
        ).alias("said"),
    )


def _group_turns_by_part(turns_df: DataFrame) -> DataFrame:
    """Return one row per pair and part, with the ordered chosen and rejected turns."""

    def collect_turns(condition: Column) -> Column:
        selected_turn = when(coalesce(condition, lit(True)), struct("turn", "said"))
        return sort_array(collect_set(selected_turn))["said"]

    return turns_df.groupBy("pair", "part").agg(
        collect_turns(col("is_chosen")).alias("chosen"),
        collect_turns(~col("is_chosen")).alias("rejected"),
    )


def _find_diverged_parts(turns_df: DataFrame) -> DataFrame:
    """Find parts whose sides diverged in an earlier part. Only multi-part pairs are compared."""
    multipart_df = materialize(
        turns_df.filter("part > 0").select("pair").distinct(), "continued"
    )
    parts_df = _group_turns_by_part(turns_df.join(multipart_df, "pair", "left_semi"))
    parts_df = materialize(
        parts_df.selectExpr("pair", "part", "chosen != rejected AS differs"), "compared"
    )
    first_diff_df = (
        parts_df.filter("differs").groupBy("pair").agg(F.min("part").alias("fork"))
    )
    diverged_df = parts_df.join(materialize(first_diff_df, "forks"), "pair").filter(
        "part > fork"
    )
    return materialize(
        diverged_df.selectExpr("pair", "part", "true AS has_forked"), "forked"
    )


def _render_pairs(
    template: ChatTemplate, vocabulary: str, batches
) -> Iterator[pa.RecordBatch]:
    encoding = None
    for batch in batches:
        encoding = encoding or template.encoding(vocabulary)
        for offset in range(0, len(batch), _PAIR_BATCH_SIZE):
            pairs = batch[offset : offset + _PAIR_BATCH_SIZE]
            columns = {
                name: pairs[name] for name in ("conv_id", "part", "n_prompt_turns")
            }
            for name in ("prompt", "chosen", "rejected"):
                rendered = _render_turns(template, encoding, pairs[name])
                columns |= zip([name, f"{name}_ids", f"{name}_mask"], rendered)
            del columns["prompt_mask"]
            yield pa.record_batch(columns)


def _render_turns(
    template: ChatTemplate, encoding: tiktoken.Encoding, turn_lists: pa.ListArray
):
    """Return the rendered text, token ids and loss mask for each list of turns."""
    start, end, newline = (
        np.array([encoding.encode_single_token(token)], np.uint32)
        for token in (template.start, template.end, "\n")
    )
    roles, texts = (field.to_pylist() for field in turn_lists.flatten().flatten())
    headers = {
        role: np.hstack([start, *_encode(encoding, role), newline])
        for role in set(roles)
    }
    rendered_turns = []
    chunks = []
    chunk_mask = []
    turn_offsets = [0]
    for role, text in zip(roles, texts):
        rendered_turns.append(f"{template.start}{role}\n{text}{template.end}\n")
        body = [*_encode(encoding, text), end]
        chunks += [headers[role], *body, newline]
        chunk_mask += [False, *[role in template.trained_roles] * len(body), False]
        turn_offsets.append(len(chunks))
    n_turns = turn_lists.value_lengths().to_numpy()
    sizes = np.fromiter(map(len, chunks), np.int64)
    n_tokens = np.diff(
        arrays.lengths_to_offsets(sizes)[turn_offsets][
            arrays.lengths_to_offsets(n_turns)
        ]
    )
    return (
        pc.binary_join(
            arrays.list_column(pa.array(rendered_turns, pa.string()), n_turns), ""
        ),
        arrays.list_column(np.concatenate(chunks or [[]]).astype(np.int32), n_tokens),
        arrays.list_column(np.repeat(np.array(chunk_mask, bool), sizes), n_tokens),
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> Iterator[np.ndarray]:
    for start in range(0, len(text), _CHARS_PER_CALL):
        yield encoding.encode_to_numpy(
            text[start : start + _CHARS_PER_CALL], disallowed_special=()
        )
