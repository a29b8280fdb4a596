"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from tokenizers import Tokenizer

from duebook.llm.texts import TokenizedTexts, apply_text_udf

ID_BYTES = 4

_REMEMBERED_BYTES = 64 * 1024 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_WORDS_PER_CALL = 128
# Printable ASCII and the Latin alphabets. This range contains no combining characters.
_LATIN_CODE_POINTS = range(0x21, 0x250)
_WHITESPACE_PROBE = " It's  two,\twords\r\n3 4 .\n\n"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full with a ``tokenizers`` file, and ``eos_token_id`` is appended.
    Documents with more than ``max_length`` tokens are split, and only the last chunk may be
    shorter than that. ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text yields only ``eos_token_id``. Each row is a separate document, even if its
    id is null or duplicated. Other columns are dropped, and empty input gives empty output. A task
    needs memory of a few tens of times the size of its longest text.
    """
    # Workers keep broadcast values between tasks, so the encoder cached in this dict is reused.
    tokenizer_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    eos_bytes = struct.pack("<I", eos_token_id)
    chunk_bytes = max_length * ID_BYTES

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        if "encoder" not in tokenizer_state.value:
            tokenizer_state.value["encoder"] = _Encoder(
                tokenizer_state.value["definition"]
            )
        documents = (
            ids + eos_bytes for ids in tokenizer_state.value["encoder"].encode(texts)
        )
        chunks = [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in documents
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    chunks = apply_text_udf(
        tokenize_and_chunk, "array<binary>", col(text), _BATCH_BYTES
    )
    return docs.select(
        col(doc_id).alias("doc_id"), posexplode(chunks).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


class _Encoder:
    """Encode texts as packed token ids, caching per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        probe_ids, *word_ids = self._encode_each(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._ignores_spacing = probe_ids == b"".join(word_ids)

        # Record each token's length in bytes of text, and the characters for which it is accurate.
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocab = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._sizes[list(vocab.values())] = [
            len(token.removesuffix(suffix)) for token in vocab
        ]
        characters = list(map(chr, _LATIN_CODE_POINTS))
        self._size_keeping = "".join(
            character
            for character, ids in zip(
                characters, self._encode_each(characters), strict=True
            )
            if self._sizes[np.frombuffer(ids, "<u4")].sum() == len(character.encode())
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._ignores_spacing:
            return self._encode_each(texts.to_pylist())
        words = TokenizedTexts.of(texts)
        return _join_groups(
            self._look_up(words.vocabulary).take(words.ids), words.counts, b""
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, encoding and caching any cache misses."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since common words tend to be seen first.
            older_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        new_words = vocabulary.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the token ids by each word's byte length.

        Batching pays off because the overhead of a tokenizer call is as high as encoding a word.
        """
        needs_fallback = (
            pc.binary_length(pc.utf8_ltrim(words, self._size_keeping)).to_numpy() > 0
        )
        batchable = words.filter(~needs_fallback)
        batches = _join_groups(
            batchable, np.bincount(np.arange(len(batchable)) // _WORDS_PER_CALL), " "
        )
        ids = b"".join(self._encode_each(batches))
        token_ends = np.cumulative_sum(
            self._sizes[np.frombuffer(ids, "<u4")], include_initial=True
        )
        word_ends = np.cumulative_sum(
            pc.binary_length(batchable).to_numpy(), include_initial=True
        )
        offsets = np.searchsorted(token_ends, word_ends)
        if offsets[-1] != len(token_ends) - 1 or not np.array_equal(
            token_ends[offsets], word_ends
        ):
            return pa.array(self._encode_each(words.to_pylist()), pa.binary())

        buffers = [
            None,
            pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        batched_ids = pa.Array.from_buffers(pa.binary(), len(batchable), buffers)
        fallback_ids = pa.array(
            self._encode_each(words.filter(needs_fallback).to_pylist()), pa.binary()
        )
        indices = (
            np.where(
                needs_fallback,
                len(batchable) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays([batched_ids, fallback_ids]).take(indices)

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids)
            for batch in batched(texts, 64)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


def _join_groups(parts: pa.Array, counts: np.ndarray, separator: str | bytes) -> list:
    """Split ``parts`` into consecutive groups of sizes ``counts`` and concatenate each group."""
    offsets = np.cumulative_sum(counts, dtype=np.int32, include_initial=True)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts), separator
    ).to_pylist()
