"""Tokenize full documents using a ``tokenizers`` definition file.

Byte-level BPE never merges across word boundaries, so texts are split at guaranteed boundaries, each distinct word
is encoded once per worker, and the token ids are gathered with Arrow. The result is identical to calling
``tokenizers`` on each full text, which is the fallback for all other tokenizer types.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    build_binary_array,
    unpack_string_array,
    find,
    build_list_array,
)
from tillbook.llm.corpus import select_id_and_text
from tillbook.llm.tasks import map_text_slices
from tillbook.llm.words import span_hashes

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 12 * 1024 * 1024
_MAX_CACHED_WORD_LENGTH = 64

# The regex that the byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize rows into ``(doc_id, ids)`` in input order, appending ``end_id``. Null text is treated as empty."""

    def to_record_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": doc_ids, "ids": build_list_array(ids.view("<i4"), offsets)}
        )

    return map_token_ids(
        docs, tokenizer_path, end_id, to_record_batch, "doc_id bigint, ids array<int>"
    )


def map_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    build_batch: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize documents in slices and convert each to ``schema`` with ``build_batch(doc_ids, ids, offsets)``."""
    broadcast_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = _load_encoder(broadcast_json.value).encode(batch["text"])
        return build_batch(
            batch["doc_id"],
            np.insert(ids, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    return map_text_slices(select_id_and_text(docs), encode_batch, schema)


class WordCachingEncoder:
    """A tokenizer that caches token ids for the first words it sees, which tend to include the most frequent ones.

    The cache holds about ``_CACHE_BYTES`` of Arrow arrays, indexed by sorted word hashes. Hits are verified by
    comparing the word bytes, to guard against hash collisions.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.cuts_words = _is_plain_byte_level_bpe(config)
        self._definition = tokenizer_json
        self._merge = _build_tiktoken_encoder(config) if self.cuts_words else None
        self._added = re.compile(
            "|".join(re.escape(token["content"]) for token in config["added_tokens"])
            or "(?!)"
        )
        self._known = pa.record_batch(
            {name: pa.array([], pa.large_binary()) for name in ("word", "ids")}
        )
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        data, offsets = unpack_string_array(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = unpack_string_array(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack_string_array(words)
        hashes = span_hashes(data, offsets[:-1], np.diff(offsets))
        indices = find(self._hashes, hashes)
        cached = self._known.take(
            pa.array(self._rows).take(pa.array(indices, mask=indices < 0))
        )
        is_miss = pc.not_equal(cached["word"], words).fill_null(True)
        misses = words.filter(is_miss)
        ids = pa.array(
            [self._merged(word) for word in misses.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        self._remember(
            pa.record_batch({"word": misses, "ids": ids}),
            hashes[is_miss.to_numpy(zero_copy_only=False)],
        )
        return pc.replace_with_mask(cached["ids"], is_miss, ids)

    def _remember(self, entries: pa.RecordBatch, hashes: np.ndarray) -> None:
        if self._known.nbytes >= _CACHE_BYTES:
            return
        cacheable = np.flatnonzero(
            pc.binary_length(entries["word"]).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        insert_positions = np.searchsorted(self._hashes, hashes[cacheable])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[cacheable])
        self._rows = np.insert(
            self._rows, insert_positions, len(self._known) + np.arange(len(cacheable))
        )
        self._known = pa.concat_batches([self._known, entries.take(cacheable)])

    def _merged(self, word: bytes) -> bytes:
        text = word.decode()
        if (
            self._merge
            and len(word) <= _MAX_CACHED_WORD_LENGTH
            and not self._added.search(text)
        ):
            ids = self._merge(text)
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> WordCachingEncoder:
    return WordCachingEncoder(tokenizer_json)


def _build_tiktoken_encoder(config: dict) -> Callable[[str], list[int]]:
    """Build a tiktoken encoder from the vocabulary. Its BPE merge loop is several times faster on short words."""
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    to_latin1 = {256 + index: byte for index, byte in enumerate(remapped)}
    added_tokens = {token["content"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"].items()
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in vocab
        if token not in added_tokens
    }
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return True for a byte-level BPE whose ids follow merge order and whose steps never cross word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"].get(left + right, -1) for left, right in merges]
    added_tokens = {token["content"] for token in config["added_tokens"]}
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and merged_ids == sorted(set(merged_ids))
        and len(model["vocab"].keys() - added_tokens) == 256 + len(merged_ids)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not set("".join(added_tokens)) & set(" \n.,!?")
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace after a visible character and sentence punctuation after an ASCII letter."""
    before, after = data[:-1], data[1:]
    is_visible = before > ord(" ")
    # In UTF-8, all non-ASCII whitespace starts with C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    is_visible[1:] &= data[:-2] != 0xC2
    is_visible[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (after == ord(" ")) | (after == ord("\n"))
    is_punctuation = (
        (after == ord("."))
        | (after == ord(","))
        | (after == ord("!"))
        | (after == ord("?"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible & is_whitespace) | (is_letter & is_punctuation)
    return is_boundary
