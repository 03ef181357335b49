"""Encode Arrow string arrays as token ids, using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes of text processed per slice, and the number of slices that share one dictionary of
# distinct words. Together they bound a task's memory usage.
SLICE_BYTES = 1 << 20
SLICES_PER_WORD_LIST = 32

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = np.isin(
    range(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORD_BATCH_SIZE = 256


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("Pass the path of a vocabulary file, or set TOKENIZER_DIR.")
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def make_token_counter(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """Return a UDF that counts the tokens in a text column. Null texts have zero tokens."""
    vocabulary = broadcast_vocabulary(spark, path)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            lengths = [np.diff(offsets) for _, offsets in encoder.encode(texts)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *lengths]))

    return count_tokens


class Encoder:
    """Encodes texts without truncation, treating nulls as empty and special tokens as plain text.

    A byte-level BPE never merges across the space before a word. With such a vocabulary each
    distinct word in a batch is encoded only once, which gives the same ids in a third of the time.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the library's thread pool would only waste time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each slice of ``texts``."""
        texts = texts.fill_null("").cast(pa.large_string())
        slice_starts = np.unique(
            _to_buffers(texts)[1][:-1] // SLICE_BYTES, return_index=True
        )[1]
        slices = [
            texts[start:end] for start, end in pairwise([*slice_starts, len(texts)])
        ]
        if self._token_bytes is None:
            return map(self._encode_whole, slices)
        groups = batched(slices, SLICES_PER_WORD_LIST)
        return chain.from_iterable(map(self._encode_by_words, groups))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts.to_pylist(), 64)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.cumsum(
            [0, *map(len, ids)]
        )

    def _encode_by_words(self, slices: Sequence[pa.Array]) -> Iterator[tuple]:
        words, offsets_by_slice = zip(*map(_pretokenize, slices))
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        distinct_words = (
            dict_encoded.chunk(0).dictionary if len(dict_encoded) else words[0]
        )
        ids_by_word = self._encode_distinct(distinct_words)
        start = 0
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        for text_offsets in offsets_by_slice:
            encoded = ids_by_word.take(
                word_indices.slice(start, text_offsets[-1]).to_numpy()
            )
            yield encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]
            start += text_offsets[-1]

    def _encode_distinct(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated batches, then split the ids by word using byte lengths."""
        data, byte_offsets = _to_buffers(words)
        is_batch_start = ~_word_start_mask(data, byte_offsets)[byte_offsets]
        is_batch_start[::_WORD_BATCH_SIZE] = True
        ids, _ = self._encode_whole(_from_buffers(data, byte_offsets[is_batch_start]))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _pretokenize(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into words without copying. Return the words and each text's offsets into them.

    Punctuation after a word and a single newline before a word are also split off. The library
    splits its input at the same positions, and this leaves far fewer distinct words.
    """
    data, offsets = _to_buffers(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_boundary = _word_start_mask(data, offsets)
    is_boundary[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _from_buffers(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a visible character in the same string.

    The mask has one entry per byte, plus one for the end offset.
    """
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & ~_WHITESPACE_LEAD_BYTES[data[1:]]
    is_word_start[offsets - 1] = False
    return is_word_start


def _to_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and each string's byte offsets."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
