"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimweave.llm.arrays import lengths_to_bounds, factorize, concat_ranges
from claimweave.llm.words import NOT_SPACE, Words, byte_class_mask, text_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

_CACHE_BITS = 21
_CACHE_IDS = 8 << 20

# Pipeline config of a tokenizer that encodes each run of letters independently and drops whitespace.
_WORDWISE_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZER = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = re.compile(r"<\|[a-z]+\|>")

# Byte class of the ASCII punctuation that never appears in a special token.
_PUNCTUATION_BYTES = bytes(
    chr(value) in string.punctuation and chr(value) not in "<|>" for value in range(256)
)


class Vocabulary:
    """A tokenizer file, broadcast once to the executors. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike | None = None,
        end_id: int = END_ID,
    ):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` appended to each text, and the bounds of each text."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = make_encoder(worker_state["definition"])
        ids, bounds = worker_state["encoder"].encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class TextEncoder:
    """Encodes every text directly with the tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(list(map(self._encode_one, texts)), pa.large_list(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Produces the same ids as :class:`TextEncoder`, but only tokenizes words missing from a fixed-size cache.

    Texts are split on whitespace and between a letter and ASCII punctuation. The tokenizer splits at
    these boundaries too, and its normalisation never crosses them.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._merge = self.tokenizer.model.tokenize
        self._spellings = _letter_spellings(self.tokenizer)
        self._letters = frozenset(map(chr, self._spellings))
        self._ends_in_letter = np.zeros((256, 256), bool)
        for letter in self._letters:
            self._ends_in_letter[(..., *letter.encode())] = True
        self._hashes = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._places = np.zeros((1 << _CACHE_BITS, 2), np.int32)
        self._ids = np.empty(_CACHE_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _CACHE_IDS:
            self._hashes[:], self._used = 0, 0
        words = self._cut(texts)
        slots = (words.hashes >> 64 - _CACHE_BITS).view(np.int64)
        spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != words.hashes)
        new_hashes, miss_codes = factorize(words.hashes[misses])
        unique_misses = np.empty(len(new_hashes), np.int64)
        unique_misses[miss_codes] = misses
        new_spans = self._learn(words, unique_misses)
        spans[misses] = new_spans[miss_codes]
        self._hashes[slots[unique_misses]], self._places[slots[unique_misses]] = (
            new_hashes,
            new_spans,
        )
        starts, lengths = spans.T.astype(np.int64)
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _cut(self, texts: pa.Array) -> Words:
        data, bounds = text_bytes(texts)
        punct_offsets = np.flatnonzero(byte_class_mask(data, _PUNCTUATION_BYTES))
        padded = np.frombuffer(bytes(2) + data, np.uint8)
        return Words(
            data,
            bounds,
            NOT_SPACE,
            cuts=punct_offsets[
                self._ends_in_letter[padded[punct_offsets], padded[punct_offsets + 1]]
            ],
        )

    def _learn(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Encode and cache the words at ``indices``, returning the start and length of each in the id buffer."""
        byte_ranges = zip(words.starts[indices].tolist(), words.stops[indices].tolist())
        ids, bounds = self._encode_each(
            [words.data[start:stop].decode() for start, stop in byte_ranges]
        )
        offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:offset], ids])
        self._ids[offset : self._used] = ids
        return np.column_stack([offset + bounds[:-1], np.diff(bounds)])

    def _encode_one(self, text: str) -> list[int]:
        # A run of letters is already one pre-token, so skip the normalizer and pre-tokenizer, which dominate runtime.
        if self._letters.issuperset(text):
            return [token.id for token in self._merge(text.translate(self._spellings))]
        return super()._encode_one(text)


def make_encoder(definition: str) -> TextEncoder:
    """Return the caching encoder if the tokenizer's pipeline is known to be compatible, otherwise the plain one."""
    config = json.loads(definition)
    supports_word_cache = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZER
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZER
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not any(token["single_word"] for token in config["added_tokens"])
    )
    return WordEncoder(definition) if supports_word_cache else TextEncoder(definition)


def _letter_spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each one- or two-byte cased letter that normalises to a single letter to its pre-tokenized form."""
    translation_table = {}
    for letter in map(chr, range(0x800)):
        normalized = tokenizer.normalizer.normalize_str(letter)
        if unicodedata.category(letter) in ("Ll", "Lu") and len(normalized) == 1:
            ((translation_table[ord(letter)], _),) = (
                tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )
    return translation_table
