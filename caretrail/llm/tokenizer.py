"""Tokenize text with a `tokenizers` or `sentencepiece` model, caching pre-token encodings on each worker.

A *pre-token* is a word with its leading whitespace. In common vocabularies, no token spans a word and
the whitespace after it, so a text's token IDs are the concatenation of its pre-tokens' IDs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from caretrail.llm.spans import (
    to_list_array,
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
)
from caretrail.llm.word_table import TOKEN_IDS_TYPE, EncodingCache

CACHE_BYTES = 64 * 2**20

_BATCH_SIZE = 128
# Unicode whitespace plus the SentencePiece space marker (U+2581).
_WHITESPACE_CHARS = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or chr(code) == "▁"
]
# A supported tokenizer must produce the same IDs for these texts whether encoded whole or per pre-token.
_PROBE_TEXTS = [
    "It's one of the  two,\n\n in the end: 12 345 é .\nNew York \t\r\n",
    "  a ",
    " ",
]


def get_tokenizer_path(filename: str) -> str:
    """Return the path to `filename` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it may end in whitespace."""
    suffix_table = np.zeros((256, 256), bool)
    for char_bytes in _WHITESPACE_CHARS:
        suffix_table[
            char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
        ] = True
    return suffix_table


_ENDS_WITH_WHITESPACE = _build_whitespace_suffix_table()


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _ENDS_WITH_WHITESPACE[
        data.take(positions - 2, mode="clip"), data[positions - 1]
    ]


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded texts: text i is `codes[offsets[i]:offsets[i + 1]]`, indexing `words` followed by `openings`.

    `words` holds the distinct pre-tokens. Each text's first pre-token is stored separately in `openings`
    because a tokenizer may handle the start of a text differently.
    """

    words: pa.Array
    openings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PreTokens:
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.append(_is_space_or_newline(data), False)
        separator_positions = np.flatnonzero(is_boundary)
        is_boundary[
            separator_positions[_follows_whitespace(data, separator_positions)]
        ] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = from_byte_buffer(data, boundaries)
        offsets = np.searchsorted(boundaries, text_offsets)
        first_indices = offsets[:-1][np.diff(offsets) > 0]
        dict_encoded = pre_tokens.dictionary_encode()
        codes = dict_encoded.indices.to_numpy().copy()
        codes[first_indices] = len(dict_encoded.dictionary) + np.arange(
            len(first_indices)
        )
        return cls(
            dict_encoded.dictionary, pre_tokens.take(first_indices), codes, offsets
        )


class Tokenizer:
    """A tokenizer backed by a serialized model. When broadcast, its cache is reused across tasks on a worker.

    No BOS/EOS tokens are added, and truncation and padding are disabled. Special tokens within a text
    get the underlying library's default handling.
    """

    def __init__(self, content: bytes, is_sentencepiece: bool, prefix: bytes):
        self._content = content
        self._is_sentencepiece = is_sentencepiece
        # Dummy prefix that stops a pre-token from being encoded as the start of a text. Its IDs are stripped afterwards.
        self._lead = prefix
        self._cache: EncodingCache | None = None

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast[Tokenizer]:
        """Broadcast a tokenizer from a local `.json` or `.model` file. Raise ValueError if its tokens span words."""
        content = Path(path).read_bytes()
        is_sentencepiece = Path(path).suffix == ".model"
        for prefix in (b"", b"a"):
            candidate = cls(content, is_sentencepiece, prefix)
            if candidate.encode(pa.array(_PROBE_TEXTS)) == candidate.encode_whole(
                pa.array(_PROBE_TEXTS)
            ):
                return spark.sparkContext.broadcast(
                    cls(content, is_sentencepiece, prefix)
                )
        raise ValueError(f"The tokens of {path} reach across words")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        pre_tokens = PreTokens.of(texts)
        ids = pa.concat_arrays(
            [
                self.encode_words(pre_tokens.words),
                self.encode_whole(pre_tokens.openings),
            ]
        ).take(pre_tokens.codes)
        return to_list_array(ids.values, ids.offsets.to_numpy()[pre_tokens.offsets])

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct non-initial pre-tokens through the cache, resetting it once it exceeds `CACHE_BYTES`."""
        if self._cache is None or self._cache.nbytes > CACHE_BYTES:
            self._cache = EncodingCache(self._encode_inside)
        return self._cache.ids_of(words)

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts directly with the underlying library, replacing invalid UTF-8 with U+FFFD."""
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        if self._is_sentencepiece:
            return pa.array(
                self._library.encode(decoded, num_threads=1), TOKEN_IDS_TYPE
            )
        # Use small batches to limit memory: the library's Encoding objects are much larger than their IDs.
        batches = (
            decoded[start : start + _BATCH_SIZE]
            for start in range(0, len(decoded), _BATCH_SIZE)
        )
        encode = partial(self._library.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [result.ids for batch in batches for result in encode(batch)],
            TOKEN_IDS_TYPE,
        )

    def _encode_inside(self, words: pa.Array) -> pa.ListArray:
        if self._lead:
            encoded = self.encode_whole(
                pa.array([self._lead + word for word in (b"", *words.to_pylist())])
            )
            return pc.list_slice(encoded, len(encoded[0]))[1:]
        if self._token_sizes is None:
            return self.encode_whole(words)
        data, offsets = to_byte_buffer(words)
        can_concat = _is_space_or_newline(data[offsets[:-1]]) & ~_follows_whitespace(
            data, offsets[1:]
        )
        parts = [
            self._encode_side_by_side(words.filter(can_concat)),
            self.encode_whole(words.filter(~can_concat)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~can_concat, kind="stable"), kind="stable")
        )

    def _encode_side_by_side(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated pre-tokens, then split the IDs by byte offset. This halves the encoding time."""
        data, offsets = to_byte_buffer(words)
        ids = self.encode_whole(
            from_byte_buffer(data, np.append(offsets[::_BATCH_SIZE], offsets[-1]))
        ).values
        token_offsets = sizes_to_offsets(self._token_sizes[ids.to_numpy()])
        # Replacing invalid UTF-8 adds bytes and shifts the offsets, so fall back to encoding each pre-token.
        if token_offsets[-1] != offsets[-1]:
            return self.encode_whole(words)
        return to_list_array(ids, np.searchsorted(token_offsets, offsets))

    @cached_property
    def _token_sizes(self) -> np.ndarray | None:
        """The number of input bytes per token ID, or None if the vocabulary does not guarantee fixed lengths."""
        backend = self._library
        if (
            self._is_sentencepiece
            or backend.normalizer
            or not isinstance(backend.pre_tokenizer, ByteLevel)
        ):
            return None
        added_tokens = backend.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or not token.content.isascii()
            for token in added_tokens
        ):
            return None
        return np.array(
            [
                len(backend.id_to_token(token_id) or "")
                for token_id in range(backend.get_vocab_size())
            ]
        )

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_buffer(self._content)
        backend.no_truncation()
        backend.no_padding()
        return backend
