"""Encode texts as token ids within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts, Words

# Size limit for an encoder's cache of words and ids. Above it, the newer half is evicted.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 1_000
# Every kind of whitespace, around words that tokenizers tend to merge with their neighbors.
_PROBE_TEXT = " of the  United States.\n\nIt's\t1 000 , e ́ ΟΔΟΣ α\x0b中 文\x0c- -\r\n"


class Encoder:
    """A tokenizer wrapper with special tokens, padding and truncation disabled.

    If the tokenizer drops whitespace and never merges words, a text's ids are the concatenation of
    its words' ids. Each distinct word is then encoded once and cached, which is much faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self.is_wordwise = self._by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        return self._by_word(texts) if self.is_wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.LargeListArray:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _by_word(self, texts: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            older_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        words = Words.between_spaces(Texts.of(texts))
        cache_indices = self._entries(words.vocabulary)
        ids = self._ids.take(cache_indices[words.codes])
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(words.offsets), ids.values
        )

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        # Build the hash table on the smaller side.
        matches = pc.fill_null(pc.index_in(self._words, vocabulary), -1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        strings = words.cast(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        ids = pa.array(encoding.ids, pa.uint32())
        return pa.LargeListArray.from_arrays(arrays.sizes_to_offsets(sizes), ids)
