"""Tokenize Arrow batches using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hailway.llm.arrays import from_binary, is_space, sizes_to_offsets, to_binary

_CACHE_BYTES = 48 * 2**20
_PIECES_PER_CALL = 512

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class Encoder:
    """Tokenizer wrapper that caches token IDs per distinct word. IDs match the tokenizer's, with no added special tokens.

    Byte-level BPE never merges across a word boundary, so texts can be split there and each piece's IDs cached.
    With any other kind of tokenizer, each text is treated as a single piece.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_at_word_boundaries(json.loads(definition))
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets (each text's start, plus the final end) and the flattened token IDs of all texts."""
        offsets, data = from_binary(texts)
        is_boundary = (
            _find_word_ends(data) if self._cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary(boundaries, data).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            ids.values.to_numpy(),
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Hashing the few requested pieces and scanning the much larger cache is cheaper than the reverse.
        matches = pc.index_in(self._pieces, pieces)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = pieces.filter(pa.array(cache_idx < 0))
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses.slice(start, _PIECES_PER_CALL))
            for start in range(0, len(misses), _PIECES_PER_CALL)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), np.array(encoding.ids, self.id_type)
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.id_type)))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Return the per-process encoder for a vocabulary file's contents. Its word cache is reused across tasks."""
    return Encoder(definition)


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \t\n\v\f\r,.")
        for token in config.get("added_tokens") or []
    )
    return (
        is_byte_level
        and added_tokens_safe
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of where whitespace follows non-whitespace, or a comma or period follows an ASCII letter."""
    is_whitespace = is_space(data)
    maybe_whitespace = is_whitespace | (data < 0x20)
    maybe_whitespace[1:] |= _WIDE_SPACE_BYTES[data[:-1]]
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~maybe_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    return is_boundary
