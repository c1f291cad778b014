"""Tokenize documents, caching the token ids of each distinct word per worker.

Texts are split into *chunks*, mostly single words, at boundaries that no token can span. A text's
ids are the concatenation of its chunks' ids, and nearly all chunks are cache hits.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from tillroll.llm.corpus import prepare_texts
from tillroll.llm.hashing import in_range, hash_spans
from tillroll.llm.ragged import (
    BinaryColumnBuilder,
    to_binary_array,
    flat_values,
    lengths_to_offsets,
    split_batches,
)

ID_TYPE = np.dtype("<u4")
# About two million words. The cache is cleared when full; frequent words quickly repopulate it.
CACHE_BYTES = 64 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CHUNKING_PROBE_TEXT = "It's a test.\n\n  Two,three!! (x) co-op/y's 1 234\t\n é. 中文\u3000 \xa0 end.\r\nÉa...b ?\n"

T = TypeVar("T")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def count_packed_ids(ids: Column) -> Column:
    """Return the number of token ids packed into a binary value."""
    return (length(ids) / ID_TYPE.itemsize).cast("long")


class WorkerCache(Generic[T]):
    """An object built lazily from a tokenizer file, once per Python worker, and reused by tasks.

    The file, a vocabulary of a few megabytes, is broadcast, so executors need no local copy.
    """

    def __init__(self, spark: SparkSession, path: str, build: Callable[[str], T]):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._build = build

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["definition"])
        return cache["built"]


class Chunks(NamedTuple):
    """Chunked texts: chunk byte offsets, each text's first chunk index, and each chunk's ids."""

    cuts: np.ndarray
    firsts: np.ndarray
    ids: pa.Array


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into chunks.

    A boundary occurs where a text starts or ends, a space or newline follows a visible character,
    or one of ``!`` to ``/`` follows a letter. It depends only on the two adjacent characters.
    """
    is_visible = data > ord(" ")
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= ~in_range(data[:-2], "\xe1", "\xe3")
    is_letter = in_range(data | np.uint8(32), "a", "z")
    # All characters with lead byte C3 are letters, except U+00D7 and U+00F7.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | np.uint8(32) != 0xB7)

    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & in_range(next_bytes, "!", "/")
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encodes text columns chunk by chunk, calling ``encode`` only on cache misses."""

    def __init__(
        self,
        encode: Callable[[str], list[int]],
        added_tokens: Sequence[str] = (),
        capacity: int = CACHE_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._forget()
        probe = _CHUNKING_PROBE_TEXT + "".join(
            f"a {token} b{token}," for token in added_tokens
        )
        if self.encode(pa.array([probe]))[0].tolist() != encode(probe):
            raise ValueError(
                "this tokenizer does not split texts at white space and punctuation"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        chunks = self.chunks(texts)
        ids, offsets = flat_values(chunks.ids, ID_TYPE)
        return ids, offsets[chunks.firsts]

    def chunks(self, texts: pa.Array) -> Chunks:
        data, offsets = flat_values(texts)
        boundaries = find_chunk_boundaries(data, offsets)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return Chunks(boundaries, np.searchsorted(boundaries, offsets), ids)

    def _recall(self, distinct_chunks: pa.Array) -> pa.Array:
        """Look up chunk ids by hash and encode misses. Bytes are compared to detect collisions."""
        if self._known.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        data, offsets = flat_values(distinct_chunks)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % np.uint64(
            len(self._entries)
        )
        entries = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known.take(entries), distinct_chunks)
        )
        if len(misses):
            new_chunks = distinct_chunks.take(misses)
            encoded = [
                self._encode(chunk.decode())
                for chunk in new_chunks.to_numpy(zero_copy_only=False)
            ]
            ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
            entries[misses] = len(self._known) + np.arange(len(misses))
            self._known.extend(*flat_values(new_chunks))
            self._ids.extend(ids, lengths_to_offsets(list(map(len, encoded))))
            self._entries[slots[misses]] = entries[misses]
        return self._ids.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(self._capacity // 12 + 1, np.int32)
        self._known, self._ids = BinaryColumnBuilder(), BinaryColumnBuilder()


def library_encoder(definition: str) -> ChunkEncoder:
    """Build a `ChunkEncoder` that encodes cache misses with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config["pre_tokenizer"] or {}
    tokenize_word = tokenizer.model.tokenize
    supports_fast_path = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            _PLAIN_WORD.fullmatch(token["content"]) for token in config["added_tokens"]
        )
    )

    def encode(text: str) -> list[int]:
        # A plain word is a single pre-token, and calling the model directly is three times faster.
        if supports_fast_path and _PLAIN_WORD.fullmatch(text):
            pre_token = text.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
            return [token.id for token in tokenize_word(pre_token)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return ChunkEncoder(encode, [token["content"] for token in config["added_tokens"]])


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, appending ``end_id`` if given.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or
    padding. A null or empty text produces no tokens other than ``end_id``.
    """
    encoder = WorkerCache(docs.sparkSession, tokenizer_path, library_encoder)
    return prepare_texts(docs).mapInArrow(
        partial(_tokenize_batches, encoder, end_id), "doc_id long, ids binary"
    )


def _tokenize_batches(
    encoder: WorkerCache[ChunkEncoder],
    end_id: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids, offsets = encoder.get().encode(batch["text"])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_binary_array(ids, offsets)}
        )
