"""Subword tokenization from a ``tokenizers`` file that matches the library's ids exactly but is several times faster."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from meterhouse.llm import arrays

DEFAULT_FILE = "word_bpe_49k.json"

# Normalizer config for tokenizers that lowercase text and collapse whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Their pre-tokenizer pattern: contractions, runs of letters, single digits and runs of other symbols.
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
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
# Code points below this one are Latin. NFC leaves them unchanged, and all Unicode versions classify them the same way.
_END_OF_LATIN = "ɐ"
_MAX_CACHED_PIECES = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with each task, so executors don't need the tokenizer file.

    Attributes:
        is_wordwise: whether encoding word by word is known to give the same ids as encoding the whole text.
    """

    definition: str
    size: int
    is_wordwise: bool

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the word-level BPE in ``TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        config = json.loads(definition)
        is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and all(
                regex.fullmatch(r"<\S+", token["content"])
                for token in config["added_tokens"]
            )
        )
        return cls(definition, tokenizer.get_vocab_size(), is_wordwise)

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, created lazily and cached for the lifetime of the task."""
        return Encoder(self)

    def __reduce__(self) -> tuple:
        return Vocabulary, astuple(self)


class Encoder:
    """Encodes batches within one task, sharing a bounded LRU cache of word pieces across them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._is_wordwise = vocabulary.is_wordwise
        self._find_pieces = regex.compile(_PIECE_PATTERN).findall
        self._encode_piece = lru_cache(_MAX_CACHED_PIECES)(
            _piece_encoder(self._tokenizer)
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without adding special tokens. Texts must not be null."""
        if not self._is_wordwise:
            return arrays.from_binary(
                pa.array(map(self._encode_any, texts.to_pylist()), pa.binary()),
                np.uint32,
            )
        words, word_offsets = arrays.split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids, id_offsets = arrays.from_binary(
            self.encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            np.uint32,
        )
        return ids, id_offsets[word_offsets]

    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode each word independently, returning its token ids as packed uint32 bytes."""
        encode = self._encode_word if self._is_wordwise else self._encode_any
        return pa.array(
            [encode(word) for word in words.to_numpy(zero_copy_only=False)], pa.binary()
        )

    def _encode_word(self, word: str) -> bytes:
        # The library spends most of its time tracking offsets, which the fast path for plain Latin words skips.
        if "<" in word or not (word.isascii() or max(word) < _END_OF_LATIN):
            return self._encode_any(word)
        word = word.lower()
        if word.isalpha():
            return self._encode_piece(word)
        return b"".join(map(self._encode_piece, self._find_pieces(word)))

    def _encode_any(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _piece_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Build a byte-level piece encoder. Printable bytes map to themselves, others to code points starting at U+0100."""
    unprintable = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    byte_to_unicode = list(range(256))
    for index, byte in enumerate(unprintable):
        byte_to_unicode[byte] = 256 + index
    tokenize = tokenizer.model.tokenize

    def encode(piece: str) -> bytes:
        tokens = tokenize(piece.encode().decode("latin-1").translate(byte_to_unicode))
        return array("I", [token.id for token in tokens]).tobytes()

    return encode
