"""Vectorized tokenization, hashing and span operations on a batch of texts within a task.

The items of all texts are concatenated into one flat array. The items of text `i` are at
`offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of about this size to bound the size of intermediate arrays.
CHUNK_BYTES = 2 << 20


class Texts(NamedTuple):
    """A batch of texts stored as a flat UTF-8 buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def ascii_lower(self) -> "Texts":
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets, starts and ends of each text's maximal runs of True in `mask`."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return np.searchsorted(starts, self.offsets), starts, ends

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove the given byte ranges, which must be sorted, disjoint and each within one text."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_bytes = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_bytes)


class Words(NamedTuple):
    """Dictionary-encoded words (`codes` into `vocabulary`) with their byte ranges in `Texts`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: Texts) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._where(~texts.is_space(), texts)

    @classmethod
    def between_punctuation(cls, texts: Texts, joiners: bytes = b"") -> "Words":
        """Tokenize valid UTF-8 into lowercase alphanumeric runs, keeping single inner joiners."""
        data = texts.data
        word_mask = np.array(
            [code > 127 or chr(code).isalnum() for code in range(256)]
        )[data]
        # UTF-8 prefixes and byte lengths of Latin-1, general and CJK punctuation.
        for prefix, length in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3)):
            matches = np.flatnonzero(data == prefix[0])
            matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
            word_mask[matches[:, None] + np.arange(length)] = False
        for joiner in joiners:
            word_mask[1:-1] |= (data[1:-1] == joiner) & word_mask[:-2] & word_mask[2:]
        words = cls._where(word_mask, texts)
        return words.respelled(pc.utf8_lower(words.vocabulary.cast(pa.large_string())))

    @classmethod
    def _where(cls, word_mask: np.ndarray, texts: Texts) -> "Words":
        offsets, starts, ends = texts.stretches(word_mask)
        words = (
            Texts(texts.data[word_mask], sizes_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        return cls(words.dictionary, words.indices.to_numpy(), offsets, starts, ends)

    def respelled(self, spellings: pa.Array) -> "Words":
        """Replace each vocabulary entry with its new spelling, merging any duplicates."""
        encoded = spellings.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], *self[2:]
        )

    def spellings(self) -> list:
        """Return the vocabulary as a Python list. Much faster than `to_pylist`."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocabulary = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about `CHUNK_BYTES` each. Longer texts are never split."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts = np.flatnonzero(
        change_mask(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the group that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each text and return them sorted."""
    base = text_ids.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Explode a list column into row indices and values, with one array per field for structs."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    items = lists.flatten()
    fields = items.flatten() if pa.types.is_struct(items.type) else [items]
    rows = np.repeat(np.arange(len(lists)), sizes)
    return rows, *(field.to_numpy(zero_copy_only=False) for field in fields)


def span_lists(
    n_texts: int, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list of (`start`, `end`) structs per text."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)), spans
    )
