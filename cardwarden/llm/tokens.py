"""Tokenize documents and split them into chunks that fit in a training sequence."""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from cardwarden.llm.texts import (
    find_run_bounds,
    lengths_to_offsets,
    concat_ranges,
    text_or_empty,
)
from cardwarden.runtime import register_pickle_by_value

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BYTES_PER_BATCH = 4 << 20
_WORDS_PER_CALL = 512
_SEPARATOR = " ~ "
_CACHE_BYTES = 64 << 20


class Encoder:
    """Encodes text using a ``tokenizers`` file that is read on the driver and sent to the executors.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each whitespace-delimited word independently. Each
    worker then encodes a word once and caches the result, which produces the same ids several times faster.
    """

    def __init__(self, path: str, *, by_word: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and each text's offset into them."""
        if not self._by_word:
            return _concat_token_ids(self._encode_text(text.as_py()) for text in texts)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        # Arrow's allocator would otherwise retain the hash tables' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids = np.frombuffer(self._ids, _TOKEN_ID_DTYPE)
        offsets = np.frombuffer(self._offsets, np.int32)
        encoded = pa.ListArray.from_arrays(offsets, ids).take(cache_indices).take(codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.offsets.to_numpy()
        ].astype(np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any that are missing."""
        if self._words.nbytes + len(self._ids) > _CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses).cast(pa.string())
        ids, offsets = _concat_token_ids(
            map(self._encode_words, batched(new_words.to_numpy(False), _WORDS_PER_CALL))
        )
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._offsets += (
            (len(self._ids) // _TOKEN_ID_DTYPE.itemsize + offsets[1:])
            .astype(np.int32)
            .tobytes()
        )
        self._ids += ids.tobytes()
        return cache_indices

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode separator-joined words in one tokenizer call, which costs a third less than separate calls.

        Falls back to one call per word if a word's tokens include the separator id.
        """
        ids, _ = self._encode_text(_SEPARATOR.join([*words, ""]))
        word_ends = np.nonzero(ids[:, None] == self._separator_ids)[0]
        if len(word_ends) == len(words):
            return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        ids, offsets = _concat_token_ids(map(self._encode_text, words))
        return ids, np.diff(offsets)

    def _encode_text(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, _TOKEN_ID_DTYPE), np.array([len(ids)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator_ids(self) -> np.ndarray:
        return self._encode_text(_SEPARATOR)[0]

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids, self._offsets = bytearray(), bytearray(np.int32(0).tobytes())


def tokenize_and_chunk(
    documents: DataFrame, encoder: Encoder, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` as little-endian uint32 values. Null or empty text produces only ``eos_id``. Duplicate rows are encoded
    separately, a null ``doc_id`` stays null, and other columns are ignored.
    """
    # The broadcast holds one tokenizer definition. Workers reuse it across tasks, which preserves the encoder's cache.
    encoder_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encoder)}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in encoder_broadcast.value:
            encoder_broadcast.value["encoder"] = cloudpickle.loads(
                encoder_broadcast.value["pickled"]
            )
        for batch in batches:
            for start_row, end_row in _batch_ranges(batch["text"], _BYTES_PER_BATCH):
                ids, offsets = encoder_broadcast.value["encoder"].encode(
                    batch["text"][start_row:end_row]
                )
                ids, doc_lengths = (
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                )
                counts = -(-doc_lengths // max_tokens)
                row = np.repeat(np.arange(len(counts)), counts)
                chunk_idx = concat_ranges(np.zeros_like(counts), counts)
                length = np.minimum(
                    doc_lengths[row] - chunk_idx * max_tokens, max_tokens
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(start_row + row),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * max_tokens,
                        "length": length,
                        "ids": [
                            chunk.tobytes()
                            for chunk in np.split(ids, np.cumsum(length)[:-1])
                        ],
                    }
                )
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _concat_token_ids(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``(ids, lengths)`` pairs into a flat array of token ids and per-text offsets."""
    ids, lengths = map(
        np.concatenate,
        zip((np.empty(0, _TOKEN_ID_DTYPE), np.empty(0, np.int64)), *parts),
    )
    return ids, lengths_to_offsets(lengths)


def _batch_ranges(texts: pa.Array, size: int) -> list[tuple[int, int]]:
    """Split ``texts`` into consecutive index ranges of about ``size`` bytes each."""
    return find_run_bounds(np.cumsum(pc.binary_length(texts).to_numpy()) // size)


register_pickle_by_value(__name__)
