"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm.arrays import (
    counts_to_offsets,
    flatten_binary,
    pack_binary,
    concat_ranges,
    slices,
)

# Letters encoded in one or two UTF-8 bytes, covering the Latin, Greek, Cyrillic, Hebrew and Arabic scripts.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x800))))
PLAIN_WORD_PATTERN = re.compile(f" ?[{LETTERS}]+")
BOUNDARY_PUNCTUATION = b"!#$%&*,.:;?"
MAX_CACHED_WORDS = 2**19
TOKENIZED_BYTES = 2**20


class _TokenIdCache(dict):
    """Cache of packed token ids by text part. Unlike ``functools.cache``, it does not wrap each key in a tuple."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self._encode = encode

    def __missing__(self, part: bytes) -> bytes:
        ids = self[part] = self._encode(part)
        return ids


def tokenize(
    tokenizer_json: str, batches: Iterable[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated token ids and per-text token counts for each chunk of UTF-8 texts.

    The ids match ``Tokenizer.encode`` without added special tokens. Most words repeat, so where the tokenizer
    allows it, texts are split into words and each distinct word is encoded once, which is several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The model's own word cache outlives the tokenizer, so every call would leak a few megabytes in a reused worker.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    split_words = _splits_before_spaces(tokenizer)
    cache = _TokenIdCache(_build_encoder(tokenizer, split_words))
    for texts in (
        batch[rows] for batch in batches for rows in slices(batch, TOKENIZED_BYTES)
    ):
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        data, offsets = flatten_binary(texts)
        part_offsets = _find_token_boundaries(data, offsets) if split_words else offsets
        parts = pack_binary(data, part_offsets).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False)
        encoded, encoded_offsets = flatten_binary(
            pa.array(map(cache.__getitem__, distinct), pa.binary())
        )
        indices = parts.indices.to_numpy()
        starts = encoded_offsets[indices] // 4
        lengths = np.diff(encoded_offsets)[indices] // 4
        token_counts = np.diff(
            counts_to_offsets(lengths)[np.searchsorted(part_offsets, offsets)]
        )
        yield encoded.view(np.uint32)[concat_ranges(starts, lengths)], token_counts


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Check that no token can span a word and the whitespace or punctuation after it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            token.content.isalpha()
            or set(token.content.encode()) & set(b" \n" + BOUNDARY_PUNCTUATION)
            for token in added_tokens
        )
    )


def _find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets merged with positions that are guaranteed to be token boundaries."""

    def is_printable(positions: np.ndarray) -> np.ndarray:
        return data[positions] - np.uint8(33) < 94

    candidates = np.flatnonzero(data[2:-1] < 64) + 2
    chars = data[candidates]
    spaces = candidates[chars == 32]
    line_ends = candidates[chars == 10]
    punctuation = candidates[np.isin(chars, list(BOUNDARY_PUNCTUATION))]
    # Printable ASCII and two-byte characters from U+00C0 onward are never whitespace.
    spaces = spaces[
        is_printable(spaces - 1) | (data[spaces - 2] - np.uint8(0xC3) <= 0xDF - 0xC3)
    ]
    line_starts = (
        line_ends[is_printable(line_ends - 1) & is_printable(line_ends + 1)] + 1
    )
    punctuation = punctuation[(data[punctuation - 1] | 32) - np.uint8(97) < 26]
    return np.sort(
        np.concatenate((spaces, line_starts, punctuation, offsets)), kind="stable"
    )


def _build_encoder(tokenizer: Tokenizer, split_words: bool) -> Callable[[bytes], bytes]:
    """Build a function that encodes a text part as packed token ids. Alphabetic words skip pre-tokenization."""
    model = tokenizer.model
    pre_tokenized = (
        map(tokenizer.pre_tokenizer.pre_tokenize_str, f" {LETTERS}")
        if split_words
        else ()
    )
    byte_level_map = {
        ord(letter): "".join(part for part, _ in parts)
        for letter, parts in zip(f" {LETTERS}", pre_tokenized)
    }

    def encode(part: bytes) -> bytes:
        text = part.decode(errors="replace")
        if split_words and PLAIN_WORD_PATTERN.fullmatch(text):
            return array(
                "I",
                [token.id for token in model.tokenize(text.translate(byte_level_map))],
            ).tobytes()
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    return encode
