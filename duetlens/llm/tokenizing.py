"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from duetlens.llm.batches import SPACE, RaggedArray, concat_ranges

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes of text to pass to an encoder per call.
ENCODE_BYTES = 6 << 20

# Possible leading bytes of a Unicode whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1_000_000


class Vocabulary:
    """A tokenizer file, read once and broadcast to the executors. The default file is in ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        config_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self.dtype = np.dtype("<u2" if _max_token_id(config) < 1 << 16 else "<u4")
        self._by_word = _supports_word_caching(config)
        self._definition = spark.sparkContext.broadcast(config_json)

    def encoder(self, match_special_tokens: bool = True) -> Encoder:
        """Create an encoder for one task.

        If ``match_special_tokens`` is false, special token strings in the input are encoded as ordinary text.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not match_special_tokens
        return (CachedWordEncoder if self._by_word else Encoder)(tokenizer, self.dtype)


class Encoder:
    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self._tokenizer, self._dtype = tokenizer, dtype

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without truncating or adding special tokens."""
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return RaggedArray.of_sizes(
            np.fromiter(chain.from_iterable(ids), self._dtype),
            [len(row) for row in ids],
        )

    def encode_documents(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each full text, followed by ``end_id``."""
        ids = self.encode(texts)
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class CachedWordEncoder(Encoder):
    """An encoder that caches token ids per word, producing the same output several times faster.

    Byte-level BPE always starts a new token at a space followed by a non-whitespace character. Texts can be split
    there, and the parts concatenated in any order, without changing the ids of any part.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        super().__init__(tokenizer, dtype)
        vocab = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self._opens_word = np.ones(256, bool)
        self._opens_word[list(_WHITESPACE_LEAD_BYTES)] = False
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content_bytes = token.content.encode()
            self._token_bytes[token_id], self._opens_word[content_bytes[0]] = (
                len(content_bytes),
                False,
            )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_binary(texts)
        is_boundary = self._word_starts(text_bytes)
        is_boundary[text_bytes.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        cache_idx = self._remember(
            RaggedArray(text_bytes.values, word_bounds).to_binary()
        )
        sizes = self._word_ids.sizes[cache_idx]
        ids = RaggedArray.of_sizes(
            self._word_ids.values[
                concat_ranges(self._word_ids.bounds[cache_idx], sizes)
            ],
            sizes,
        )
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(word_bounds, text_bytes.bounds)]
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return each word's index in the cache."""
        n_cached = len(self._words)
        cached = self._word_ids
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new = self._encode_words(
            RaggedArray.of_binary(dict_encoded.dictionary[n_cached:])
        )
        self._words = dict_encoded.dictionary
        self._word_ids = RaggedArray.of_sizes(
            np.append(cached.values, new.values), np.append(cached.sizes, new.sizes)
        )
        return dict_encoded.indices[n_cached:].to_numpy()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), RaggedArray.of_sizes(
            np.empty(0, self._dtype), []
        )

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode words in concatenated chunks, then split the ids by word using each token's byte length."""
        is_chunk_start = ~self._word_starts(words)[words.bounds]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = RaggedArray(words.values, words.bounds[is_chunk_start]).lists()
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(chunk.tobytes().decode()) for chunk in chunks
            ),
            self._dtype,
        )
        byte_starts = np.concatenate([[0], np.cumsum(self._token_bytes[ids])])
        return RaggedArray(ids, np.searchsorted(byte_starts, words.bounds))

    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of the spaces that are followed by a non-whitespace character in the same text.

        The mask has one entry per byte, plus one for the end position.
        """
        is_word_start = np.zeros(len(texts.values) + 1, bool)
        space_idx = np.flatnonzero(texts.values[:-1] == SPACE)
        is_word_start[space_idx] = self._opens_word[texts.values[space_idx + 1]]
        is_word_start[texts.bounds - 1] = False
        return is_word_start


def _max_token_id(config: dict) -> int:
    vocab = config["model"]["vocab"]
    ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
    return max(chain(ids, (token["id"] for token in config["added_tokens"])))


def _supports_word_caching(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
