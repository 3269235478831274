"""Deobfuscate words and weight potentially abusive terms by their context."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts, Words

# A term whose context weight is below this threshold counts as a mention rather than a use.
MENTION_THRESHOLD = 1.0
WINDOW_WORDS = 5

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = """
    alleged called insult phrase quote quoted reported said says slur term testified word wrote
    beleidigung genannt nannte sagte schrieb wort zitat zitiert
    cité déclaré écrit insulte mot terme traité
    citó dijo escribió insulto llamó palabra término
""".split()
SECOND_PERSON_WORDS = (
    "you your yourself dich dir bist toi tu vous eres tú usted".split()
)

# Weights for a term inside quotation marks, near a reporting word, and near a second-person word.
_QUOTED, _REPORTED, _ADDRESSED = 0.1, 0.4, 2.0
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_OPENING_QUOTES = [mark.encode() for mark in "\"“„‘«'>"]
_QUOTATION = re.compile(
    "|".join(
        [
            r'"[^"\n]{1,600}"',
            *(f"{left}.{{1,600}}?{right}" for left, right in ("“”", "„“", "‘’", "«»")),
            r"'(?<!\w')[^'\n]{1,600}'(?!\w)",
            r">(?<![^\n]>).*",
        ]
    ).encode()
)


def deobfuscate(words: list[str]) -> list[str]:
    """Decode leetspeak in lowercase words and collapse runs of 3+ identical characters to one."""
    normalized = re.sub(
        r"(.)\1\1+",
        r"\1",
        "\n".join(words).encode().translate(_LEETSPEAK_TABLE).decode(),
    )
    return normalized.split("\n") if words else []


def words_in_context(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the deobfuscated words of the texts and a context weight for each word."""
    texts = Texts.of(column)
    words = Words.between_punctuation(texts, joiners=b"*@$!")
    words = words.respelled(pa.array(deobfuscate(words.spellings()), pa.string()))
    weights = np.ones(len(words.codes))
    weights[_positions_near_cues(words, SECOND_PERSON_WORDS)] = _ADDRESSED
    for offset, text in zip(texts.offsets, texts.to_arrow().to_pylist()):
        if not any(mark in text for mark in _OPENING_QUOTES):
            continue
        for quotation in _QUOTATION.finditer(text):
            weights[
                slice(*np.searchsorted(words.starts, offset + quotation.span()))
            ] = _QUOTED
    weights[_positions_near_cues(words, REPORTING_WORDS)] *= _REPORTED
    return words, weights


def _positions_near_cues(words: Words, cues: list[str]) -> np.ndarray:
    """Return positions within `WINDOW_WORDS` of a cue in the same text. May contain duplicates."""
    is_cue = pc.is_in(words.vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
    cue_positions = np.flatnonzero(is_cue[words.codes])
    rows = arrays.group_indices(words.offsets, cue_positions)
    starts = np.maximum(cue_positions - WINDOW_WORDS, words.offsets[rows])
    ends = np.minimum(cue_positions + WINDOW_WORDS + 1, words.offsets[rows + 1])
    return arrays.concat_ranges(starts, ends - starts)
