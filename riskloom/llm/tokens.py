"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from riskloom import files
from riskloom.llm import arrays

ID_DTYPE = np.dtype("<u4")

# Normalization and pre-tokenization steps of word-level vocabularies. They drop whitespace, so no
# token spans it.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# These steps only lowercase a run of Latin-1 letters, and always split off the punctuation below.
_PLAIN_STEM = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;?'

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 512


def read_vocabulary(
    spark: SparkSession, filename: str, folder: str | None = None
) -> str:
    """Read a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so only the submitting machine needs the file.
    """
    return files.read_text(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{filename}")


def make_text_encoder(
    vocabulary: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder that returns concatenated token ids and the token count of each text.

    No special tokens are added.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_word_level(tokenizer):
        return _WordEncoder(tokenizer).encode

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, dtype=ID_DTYPE) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    return encode


def _is_word_level(tokenizer: Tokenizer) -> bool:
    stages = {
        "normalizers": tokenizer.normalizer,
        "pretokenizers": tokenizer.pre_tokenizer,
    }
    if None in stages.values() or not getattr(
        tokenizer.model, "end_of_word_suffix", None
    ):
        return False
    steps = (
        json.loads(stage.__getstate__()).get(name, []) for name, stage in stages.items()
    )
    return sum(steps, []) == _WORD_LEVEL_STEPS


class _TokenCache:
    """Cache of token ids, stored as binary values, that only encodes strings on a cache miss."""

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._strings = pa.array([""])
        self._ids = pa.array([b""])

    def __call__(self, strings: pa.Array) -> pa.Array:
        if len(self._strings) > _WORD_CACHE_SIZE:
            self._strings, self._ids = self._strings[:1], self._ids[:1]
        indices = pc.index_in(strings, self._strings).fill_null(-1).to_numpy().copy()
        misses = strings.filter(indices < 0).dictionary_encode()
        indices[indices < 0] = misses.indices.to_numpy() + len(self._strings)
        batches = batched(
            misses.dictionary.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode(list(batch)) for batch in batches)]
        )
        self._strings = pa.concat_arrays([self._strings, misses.dictionary])
        return self._ids.take(indices)


class _WordEncoder:
    """Encodes each distinct word once, for tokenizers that encode words independently.

    Most words have a plain stem, which takes a fast path directly to the tokenizer's model. The
    remainder, or the whole word if it has no plain stem, goes through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        stem_tokenizer = Tokenizer(tokenizer.model)
        steps = [pre_tokenizers.WhitespaceSplit(), tokenizer.pre_tokenizer[1]]
        stem_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        suffix = tokenizer.model.end_of_word_suffix
        vocab = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        ends_word[list(vocab.values())] = [token.endswith(suffix) for token in vocab]
        self._stems = _TokenCache(partial(_encode_stems, stem_tokenizer, ends_word))
        self._rests = _TokenCache(partial(_encode_words, tokenizer))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, n_words = arrays.split_words(texts)
        dict_array = words.dictionary_encode()
        data, word_offsets = arrays.raw_bytes(dict_array.dictionary)
        stems = pc.ascii_rtrim(dict_array.dictionary, _TRAILING_PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, _PLAIN_STEM)
        split_offsets = np.repeat(word_offsets, 2)[:-1]
        split_offsets[1::2] += pc.if_else(
            is_plain, pc.binary_length(stems), 0
        ).to_numpy()
        word_parts = arrays.binary_column(data, split_offsets).view(pa.string())
        encoded_parts = self._stems(pc.utf8_lower(word_parts[::2])), self._rests(
            word_parts[1::2]
        )

        ids_per_word = pc.binary_join_element_wise(*encoded_parts, b"")
        ids, id_offsets = arrays.raw_bytes(ids_per_word.take(dict_array.indices))
        return (
            ids.view(ID_DTYPE),
            np.diff(id_offsets[arrays.lengths_to_offsets(n_words)])
            // ID_DTYPE.itemsize,
        )


def _encode_stems(bare: Tokenizer, ends_word: np.ndarray, stems: list[str]) -> pa.Array:
    (encoding,) = bare.encode_batch_fast([" ".join(stems)], add_special_tokens=False)
    ids = np.array(encoding.ids, dtype=ID_DTYPE)
    return arrays.binary_column(ids, np.append(0, np.flatnonzero(ends_word[ids]) + 1))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return arrays.binary_column(np.array(encoding.ids, dtype=ID_DTYPE), offsets)
