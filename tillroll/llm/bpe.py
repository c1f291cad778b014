"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file."""

import json
import re
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from tillroll.llm.corpus import prepare_texts
from tillroll.llm.ragged import (
    to_binary_array,
    flat_values,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from tillroll.llm.tokenizing import (
    BYTE_TO_CODE_POINT,
    ID_TYPE,
    ChunkEncoder,
    WorkerCache,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_NO_SYMBOL = -1


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    The ids match the output of the ``tokenizers`` library without added special tokens, truncation
    or padding. Null or empty text produces no ids and decodes to an empty string. Each input row
    produces one output row, even if its ``doc_id`` is duplicated or null. Rows are encoded
    independently, so encoding requires no shuffle.
    """
    codec = WorkerCache(docs.sparkSession, tokenizer_path, BytePairCodec)
    schema = "doc_id long, ids binary" + (", decoded string" if with_decoded else "")
    return prepare_texts(docs).mapInArrow(
        partial(_encode_batches, codec, with_decoded), schema
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and the ``decoded`` text.

    Special tokens are preserved and unknown ids are dropped.
    """
    codec = WorkerCache(encoded.sparkSession, tokenizer_path, BytePairCodec)
    df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return df.mapInArrow(partial(_decode_batches, codec), "doc_id long, decoded string")


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges in ``O(n log n)``, lowest rank first, breaking ties from left to right.

    ``ranks`` maps each mergeable pair to its rank, and ``merged_ids[rank]`` is the resulting
    symbol. Symbols are held in a doubly linked list. The heap uses lazy deletion: entries
    invalidated by a merge are left in place and skipped when popped.
    """
    get_rank, end = ranks.get, len(symbols)
    pair_ranks = map(get_rank, zip(symbols, symbols[1:]))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    # A single sentinel terminates both ends of the list, since it is at both index `end` and -1.
    symbols = [*symbols, _NO_SYMBOL]
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 2))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = symbol = merged_ids[rank]
        symbols[right] = _NO_SYMBOL
        next_index[left] = successor = next_index[right]
        prev_index[successor], predecessor = left, prev_index[left]
        if (rank := get_rank((symbols[predecessor], symbol))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((symbol, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BytePairCodec:
    """BPE encoder and decoder for a tokenizer file.

    Normalisation and pre-tokenization are delegated to the tokenizer's own components, because
    the result depends on the Unicode tables they were built with.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel"):
            raise ValueError(
                "only BPE models with a byte-level decoder or none are supported"
            )
        if unsupported := [
            option for option in _UNSUPPORTED_OPTIONS if model.get(option)
        ]:
            raise ValueError(f"unsupported BPE options: {', '.join(unsupported)}")

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._encoder = ChunkEncoder(
            _TextEncoder(config, added_tokens), list(added_tokens)
        )

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | added_tokens).items()
        }
        to_bytes = _token_to_bytes if decoder else str.encode
        table = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._strings = pa.array(table, pa.binary())
        self._separator = b"" if decoder else b" "

    def encode(self, column: pa.Array) -> pa.Array:
        return to_binary_array(*self._encoder.encode(column))

    def decode(self, column: pa.Array) -> pa.Array:
        """Concatenate the tokens for each row, space-separated if the tokenizer has no decoder."""
        ids, offsets = flat_values(column, ID_TYPE)
        tokens = self._strings.take(np.minimum(ids, len(self._strings) - 1))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.array(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class _TextEncoder:
    """Encode one text, mapping added tokens directly to ids and applying BPE to the rest."""

    def __init__(self, config: dict, added_tokens: dict[str, int]):
        model = config["model"]
        self._vocabulary = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        token_to_id = self._vocabulary.__getitem__
        self._ranks = {
            (token_to_id(left), token_to_id(right)): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [token_to_id(left + right) for left, right in merges]

        self._added = added_tokens
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        overrides = {"added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}
        preprocessor = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

    def __call__(self, text: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            for word, _ in self._splitter.pre_tokenize_str(part):
                char_ids = map(
                    self._vocabulary.get, [*word[:-1], word[-1] + self._word_end]
                )
                symbols = [symbol for symbol in char_ids if symbol is not None]
                ids += merge_symbols(symbols, self._ranks, self._merged)
        return ids


_CHAR_TO_BYTE = {code_point: byte for byte, code_point in enumerate(BYTE_TO_CODE_POINT)}


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to bytes, using UTF-8 for added tokens outside that alphabet."""
    chars = token.translate(_CHAR_TO_BYTE)
    return chars.encode("latin-1") if max(chars) <= "\xff" else token.encode()


def _encode_batches(
    codec: WorkerCache[BytePairCodec],
    with_decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        columns = {"doc_id": batch["doc_id"], "ids": codec.get().encode(batch["text"])}
        if with_decoded:
            columns["decoded"] = codec.get().decode(columns["ids"])
        yield pa.record_batch(columns)


def _decode_batches(
    codec: WorkerCache[BytePairCodec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": codec.get().decode(batch["ids"])}
        )
