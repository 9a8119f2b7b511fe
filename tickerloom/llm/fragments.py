"""Deduplicated tokenization: each distinct word in a block of texts is encoded only once.

A byte-level tokenizer never merges across certain boundaries, such as the space before a word.
Texts are split there into fragments, about 90% of which are duplicates in a large block.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.arrays import (
    from_binary_array,
    iter_segment_slices,
    to_binary_array,
    to_list_array,
)

# Sharing a fragment dictionary across more text leaves fewer fragments to tokenize.
MAX_CACHE_BYTES = 2**25
# Bytes of text per output batch, and per splitting or tokenization step.
_OUTPUT_BYTES = 2**21
_STEP_BYTES = 2**18
_JOINED_FRAGMENTS = 128

# Maps each fragment to its token ids.
EncodeFn = Callable[[pa.StringArray], pa.ListArray]

_OTHER, _ALPHANUMERIC, _PUNCTUATION, _BLANK, _MAYBE_SPACE = range(5)


def _build_byte_classes() -> bytes:
    classes = np.full(256, _OTHER, np.uint8)
    classes[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    classes[list(string.punctuation.encode())] = _PUNCTUATION
    # Control characters, and the UTF-8 lead bytes of non-ASCII whitespace.
    classes[[*range(32), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
    classes[ord(" ")] = _BLANK
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


class FragmentCache:
    """Cache of fragment token ids across blocks. It is cleared when it exceeds `max_bytes`."""

    def __init__(self, max_bytes: int = 2**25) -> None:
        self.max_bytes = max_bytes
        self._forget()

    def ids_of(self, fragments: pa.StringArray, encode: EncodeFn) -> pa.ListArray:
        """Return the token ids of distinct `fragments`, calling `encode` only on cache misses."""
        indices = pc.index_in(fragments, self.fragments).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        misses = fragments.filter(is_miss)
        indices[is_miss] = len(self.fragments) + np.arange(len(misses))
        batches = iter_segment_slices(from_binary_array(misses)[1], _STEP_BYTES)
        self.ids = pa.concat_arrays(
            [self.ids, *(encode(misses[batch]) for batch in batches)]
        )
        self.fragments = pa.concat_arrays([self.fragments, misses])
        ids = self.ids.take(indices)
        if self.fragments.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget()
        return ids

    def _forget(self) -> None:
        self.fragments, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


def encode_by_fragments(
    texts: pa.Array,
    encode: EncodeFn,
    special_tokens: Collection[str],
    cache: FragmentCache | None = None,
) -> Iterator[pa.ListArray]:
    """Yield the token ids of `texts` in batches, calling `encode` only on distinct fragments.

    Pass a shared `cache` to reuse encoded fragments across calls.
    """
    data, text_offsets = from_binary_array(texts)
    splits = [
        _find_fragment_starts(
            data, text_offsets[batch.start : batch.stop + 1], special_tokens
        )
        for batch in iter_segment_slices(text_offsets, _STEP_BYTES)
    ]
    splits = np.concatenate([*splits, text_offsets[-1:]], dtype=np.int32)
    fragments = to_binary_array(data, splits).dictionary_encode()
    encoded = (cache or FragmentCache()).ids_of(
        fragments.dictionary.view(pa.string()), encode
    )
    first_fragments = np.searchsorted(splits, text_offsets)
    for batch in iter_segment_slices(text_offsets, _OUTPUT_BYTES):
        batch_offsets = first_fragments[batch.start : batch.stop + 1]
        ids = encoded.take(fragments.indices[batch_offsets[0] : batch_offsets[-1]])
        yield to_list_array(
            ids.values, ids.offsets.to_numpy()[batch_offsets - batch_offsets[0]]
        )


def merge_fragments(
    fragments: pa.StringArray, special_tokens: Collection[str]
) -> pa.StringArray:
    """Concatenate adjacent fragments at safe split points, leaving their tokens unchanged."""
    data, offsets = from_binary_array(fragments)
    can_merge = np.isin(
        offsets,
        _find_fragment_starts(data, offsets[[0, -1]], special_tokens),
        kind="table",
    )
    # Whether a split is safe also depends on the next byte, which must be in the same fragment.
    can_merge[:-1] &= np.diff(offsets) > 1
    can_merge[::_JOINED_FRAGMENTS] = False
    return to_binary_array(data, offsets[~can_merge]).view(pa.string())


def _find_fragment_starts(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the offsets of text starts, spaces before words and punctuation after alphanumerics.

    Never splits inside a special token or between it and the preceding whitespace.
    """
    raw = data[text_offsets[0] : text_offsets[-1]].tobytes()
    classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
    is_start = np.zeros(len(raw) + 1, bool)
    is_start[:-2] = (classes[:-1] == _BLANK) & (classes[1:] < _BLANK)
    is_start[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
    if present := [token.encode() for token in special_tokens if token.encode() in raw]:
        longest_first = sorted(present, key=len, reverse=True)
        for match in re.finditer(b"|".join(map(re.escape, longest_first)), raw):
            is_start[max(match.start() - 1, 0) : match.end()] = False
    is_start[text_offsets - text_offsets[0]] = True
    return (np.flatnonzero(is_start[:-1]) + text_offsets[0]).astype(np.int32)
