"""Encode text using a tokenizer file, with a cache so that each worker encodes each distinct word once.

``token_ids`` is a binary column of little-endian unsigned 32-bit integers, which Spark transfers as a single value.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedyard.llm.arrays import Ragged, isin_bytes, sizes_to_offsets, iter_chunk_bounds
from feedyard.llm.frames import iter_text_slices

TOKEN_DTYPE = np.dtype("<u4")

# Larger slices repeat more words and so need fewer cache lookups, but use more memory. This is half an Arrow batch.
TOKENIZER_SLICE_BYTES = 13 << 18
CACHE_BYTES = 64 << 20
_MAX_UNCACHED_BYTES_PER_BATCH = 1 << 15

# Normaliser and pre-tokeniser configs, in tokenizer file format, under which no token spans the start of a word.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_CACHEABLE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
]

# Bytes that cannot start a whitespace character. In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_SPACE_BYTES = bytes(
    byte for byte in range(33, 256) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts segment by segment, caching up to ``max_bytes`` of segments and their token IDs."""

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable[list[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode, self._limit = encode_fn, max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: Ragged, boundary_mask: np.ndarray) -> Ragged:
        """Return the token IDs of UTF-8 ``texts``. ``boundary_mask`` flags the bytes that start independent segments."""
        is_boundary = np.append(boundary_mask, True)
        is_boundary[texts.offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = Ragged(texts.values, segment_offsets).to_binary().dictionary_encode()
        token_ids = Ragged.of_bytes(
            self._look_up(segments.dictionary).take(segments.indices), TOKEN_DTYPE
        )
        return Ragged(
            token_ids.values,
            token_ids.offsets[np.searchsorted(segment_offsets, texts.offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Evict the newer half of the cache, since frequent words tend to be cached early.
        while len(self._words) and self._words.nbytes + self._ids.nbytes > self._limit:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        id_chunks = [self._ids]
        for start, stop in iter_chunk_bounds(
            Ragged.of_bytes(new_words).offsets, _MAX_UNCACHED_BYTES_PER_BATCH
        ):
            token_ids = list(
                self._encode(
                    new_words[start:stop]
                    .cast(pa.string())
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
            )
            flat_ids = np.fromiter(chain.from_iterable(token_ids), TOKEN_DTYPE)
            id_chunks.append(
                Ragged(
                    flat_ids,
                    sizes_to_offsets(np.fromiter(map(len, token_ids), np.int64)),
                ).to_binary()
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays(id_chunks)
        return self._ids.take(cache_indices)


class DocumentEncoder:
    """Produces the same token IDs as the tokenizers library does for a whole text, followed by ``end_id``.

    No special tokens are added. Special token strings in the text map to their IDs, or are encoded as plain text if
    ``escape_special`` is set. The tokenizer file is read when the encoder is constructed. Broadcast the encoder so that
    each worker keeps one cache for the duration of the job. A text is encoded as a single segment if it contains an
    added token, or if the tokenizer is not known to encode words independently.
    """

    def __init__(self, path: str, end_id: int, *, escape_special: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self._escape = escape_special
        config = json.loads(self._definition)
        added_tokens = config.get("added_tokens", [])
        is_cacheable = (
            config.get("normalizer"),
            config.get("pre_tokenizer"),
        ) in _WORD_CACHEABLE_CONFIGS
        self._wordwise = is_cacheable and not any(
            token["normalized"] for token in added_tokens
        )
        self._added_tokens = "|".join(
            re.escape(token["content"]) for token in added_tokens
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_cache"}

    @property
    def highest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        raw = Ragged.of_bytes(texts)
        boundary_mask = _flag_word_boundaries(raw) & self._wordwise
        if self._added_tokens:
            boundary_mask &= ~raw.spread(
                np.asarray(pc.match_substring_regex(texts, self._added_tokens))
            )
        token_ids = self._cache.encode(raw, boundary_mask)
        return Ragged(
            np.insert(token_ids.values, token_ids.offsets[1:], self.end_id),
            token_ids.offsets + np.arange(len(token_ids) + 1),
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield the ``doc_id`` values and encoded ``text`` of each slice of rows. Null text is treated as empty."""
        for batch in batches:
            for row_slice, texts in iter_text_slices(
                batch["text"], TOKENIZER_SLICE_BYTES
            ):
                yield batch["doc_id"][row_slice], self.encode(texts)

    @cached_property
    def _cache(self) -> WordCache:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._escape
        return WordCache(
            lambda words: (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            )
        )


def _flag_word_boundaries(texts: Ragged) -> np.ndarray:
    """Flag the space before a word, both sides of a line feed before a word, and punctuation after a letter."""
    raw = texts.values
    is_non_space = np.append(isin_bytes(raw, _NON_SPACE_BYTES), False)
    is_non_space[texts.offsets] = False
    precedes_word = is_non_space[1:-1]
    newline_before_word = (raw[:-1] == ord("\n")) & precedes_word
    ends_word = isin_bytes(raw[:-1], string.ascii_letters.encode()) & isin_bytes(
        raw[1:], string.punctuation.encode()
    )
    boundary_mask = np.zeros(len(raw), bool)
    boundary_mask[:-1] = newline_before_word | ((raw[:-1] == ord(" ")) & precedes_word)
    boundary_mask[1:] |= newline_before_word | ends_word
    return boundary_mask
