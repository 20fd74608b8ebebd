"""Tokenise full documents, caching the token ids of each distinct word per Python worker."""

import codecs
import os
import re
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wearline.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    pack_binary,
    concat_ranges,
    unpack_binary,
    whole_text,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 4 << 20
_MAX_CACHE_BYTES = 128 << 20
_BYTES_PER_ENTRY = 160
# A pattern for words that the byte-level pre-tokenizer never splits, and its byte-to-character mapping.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenise(df: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Replace `text` with `ids` (little-endian uint32 token ids ending in `end_id`) and their count, `doc_tokens`.

    Nulls are treated as empty strings, and special tokens in the input are encoded as ordinary text. The tokenizer
    file is only needed on the driver.
    """
    schema = (
        StructType(list(df.drop("text").schema))
        .add("ids", "binary")
        .add("doc_tokens", "long")
    )
    shared = df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    encode = partial(_encode_batches, shared=shared, end_id=end_id)
    return df.withColumn("text", whole_text("text")).mapInArrow(encode, schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse their copy of a broadcast value across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        chunk = chunk.drop_columns("text").append_column(
            "ids", pack_binary(ids, offsets)
        )
        yield chunk.append_column("doc_tokens", pa.array(np.diff(offsets)))


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    Texts are split only at guaranteed byte-level pre-tokenizer boundaries. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._model = tokenizer.model
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = unpack_binary(texts, np.uint8)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(data, boundaries).view(pa.string()).dictionary_encode()
        packed_ids = [
            self._known.get(word) or self._learn(word)
            for word in words.dictionary.to_numpy(False)
        ]

        (ids, offsets), word_indices = (
            unpack_binary(pa.array(packed_ids, pa.binary()), TOKEN_ID_DTYPE),
            words.indices.to_numpy(),
        )
        lengths = np.diff(offsets)[word_indices]
        return (
            ids[concat_ranges(offsets[word_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _learn(self, word: str) -> bytes:
        if self._by_words and _LATIN_WORD.fullmatch(word):
            byte_level_word, _ = codecs.charmap_decode(
                word.encode(), "strict", _BYTE_ALPHABET
            )
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        # Frequent words appear early, so a full cache needs no eviction.
        if self._known_bytes < _MAX_CACHE_BYTES:
            self._known[word] = packed_ids
            self._known_bytes += _BYTES_PER_ENTRY + len(word) + len(packed_ids)
        return packed_ids


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, 0 to `len(data)` inclusive, where splitting cannot change the tokens."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_newline = data == 0x0A
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & (is_space | is_newline)[1:]) | (
        is_letter[:-1] & (is_visible & ~is_letter)[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary
