"""Batch tokenization from a ``tokenizers`` file, encoding each distinct word once per batch."""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from cardsieve.llm.text import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_binary_array,
    concat_lists,
)

# In UTF-8, every whitespace character starts with one of these bytes.
_WHITE_SPACE_STARTS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 200
_MAX_PLAIN_TEXT_LENGTH = 20_000

# Byte-level BPE pre-tokenizes text with this pattern. Its vocabulary maps the printable bytes to
# themselves and the remaining bytes, in order, to the characters starting at U+0100.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Latin, Greek, Cyrillic and common punctuation have the same categories in recent Unicode versions.
_STABLE_UNICODE_RANGES = r"\x{0}-\x{52F}\x{2010}-\x{2027}"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path; ``directory`` defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass
class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Stores the serialized tokenizer in ``definition``, so executors need no copy of the file.
    """

    definition: str
    vocabulary_size: int
    splits_at_words: bool
    merges_by_id: bool

    @classmethod
    def load(cls, path: str) -> "TextEncoder":
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        config = json.loads(definition)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        splits_at_words = (
            not config["normalizer"]
            and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and not any(
                t["rstrip"] or " " in t["content"] for t in config["added_tokens"]
            )
        )
        vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        merges_by_id = splits_at_words and _merges_follow_id_order(
            tokenizer, config["model"]
        )
        return cls(definition, vocabulary_size, splits_at_words, merges_by_id)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Byte-level BPE always starts a new token at a space followed by a non-whitespace character,
        so texts are split at those boundaries and only the distinct words are tokenized.
        """
        if not self.splits_at_words:
            return self._encode_each(texts)
        data, offsets = get_bytes_and_offsets(texts)
        word_starts = self._fresh_starts(data)
        word_starts[offsets] = True
        word_starts = np.flatnonzero(word_starts)
        words = to_binary_array(data, word_starts).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_lists(ids, np.searchsorted(word_starts, offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the token ids back into words by byte offset."""
        data, offsets = get_bytes_and_offsets(words)
        is_batch_start = ~self._fresh_starts(data)[offsets]
        is_batch_start[:-1] |= np.diff(offsets) == 1
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._encode_each(to_binary_array(data, offsets[is_batch_start])).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, using the much faster ``tiktoken`` when its ids are sure to match."""
        texts = texts.cast(pa.string())
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        patterns = [
            f"[^{_STABLE_UNICODE_RANGES}]",
            *(re.escape(t.content) for t in added_tokens),
        ]
        fallback_mask = pc.match_substring_regex(texts, "|".join(patterns)).to_pylist()

        def encode(text: str, needs_fallback: bool) -> list[int]:
            if (
                self.merges_by_id
                and not needs_fallback
                and len(text) < _MAX_PLAIN_TEXT_LENGTH
            ):
                return self._ranked.encode_ordinary(text)
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        ids = [
            np.array(tokens, np.int32)
            for tokens in map(encode, texts.to_pylist(), fallback_mask)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _fresh_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & self._is_visible[data[1:]]
        return is_word_start

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): i
            for token, i in vocab.items()
        }
        return tiktoken.Encoding(
            "own", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _is_visible(self) -> np.ndarray:
        """Boolean lookup table of the bytes that cannot start whitespace or an added token."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        ambiguous_bytes = [
            *_WHITE_SPACE_STARTS,
            *(t.content.encode()[0] for t in added_tokens),
        ]
        return ~np.isin(np.arange(256), ambiguous_bytes)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = np.zeros(self.vocabulary_size, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            byte_lengths[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def _merges_follow_id_order(tokenizer: Tokenizer, model: dict) -> bool:
    """Check whether the model is equivalent to always merging into the token with the lowest id.

    This holds if the merges produce ascending ids and each token's text encodes to a single token.
    """
    if model["type"] != "BPE" or model["dropout"] or model["ignore_merges"]:
        return False
    vocab = model["vocab"]
    added_tokens = tokenizer.get_added_tokens_decoder()
    merged_ids = [vocab.get("".join(pair), -1) for pair in model["merges"]]
    return (
        merged_ids == sorted(set(merged_ids))
        and sum(len(token) == 1 for token in vocab) == 256
        and all(
            i in added_tokens or len(tokenizer.model.tokenize(t)) == 1
            for t, i in vocab.items()
        )
    )
