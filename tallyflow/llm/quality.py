"""Line-level quality filtering: remove low-quality lines, then flag documents by how much remains.

All rules are per-row column expressions, so there is no shuffle and no Python runs on executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.binding import let
from tallyflow.llm.frames import WORD, text_or_empty, with_struct_fields

RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels that appear on their own line.
MENU_LABELS = (
    "about",
    "about us",
    "back",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "register",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases found in legal footers, consent banners and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = rf"{_SYMBOL}|[!?](?=[!?])|(?<=[!?])[!?]"
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
_SEPARATOR = r"\s[|»›>·•/]\s"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # A line is a menu if it has two or more separators, and at least one per this many characters.
    menu_item_chars: int = 25
    # Longer lines are treated as prose, even if they contain a boilerplate phrase.
    boilerplate_line_chars: int = 200
    # Maximum percentage of a line's characters that are symbols or runs of ! and ?.
    max_noise_percent: int = 10
    # Maximum percentage of a document's characters that cleaning may remove.
    max_lost_percent: int = 50
    min_words: int = 20
    # Maximum percentage of a document's words covered by n-grams that repeat within it.
    max_repeat_percent: int = 30
    repeat_window_words: int = 8


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `clean_text`, quality metrics and a `kept` flag to each document.

    Text is split on line feeds and blank lines are dropped. A line is removed by the first rule it
    fails:

    - navigation: it is a menu label, or a list of short items between separators;
    - boilerplate: it is short and contains a boilerplate phrase;
    - punctuation: it has no sentence-ending punctuation, or too many symbols.

    The `n_<rule>_lines` columns count the removed lines, and `lost_share` is their fraction of all
    line characters. `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier
    line) and `n_repeat_words` are computed before cleaning. `base_failed` flags text that is too
    short or too repetitive. A document is kept unless it is flagged or cleaning removes too much.

    A null or empty text has all-zero metrics and is not kept. Each row is evaluated independently
    and in full, regardless of length or id. Output columns overwrite existing columns of the same
    name.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    tagged_lines = F.transform(
        lines,
        lambda line: F.struct(
            line.alias("text"), _failed_rule(line, rules).alias("rule")
        ),
    )
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    parsed = F.struct(tagged_lines.alias("lines"), words.alias("words"))
    return with_struct_fields(
        docs,
        let(parsed, lambda p: _evaluate_quality(text, p["lines"], p["words"], rules)),
    )


def _failed_rule(line: Column, rules: QualityRules) -> Column:
    n_chars = F.length(line)
    n_separators = F.regexp_count(line, F.lit(_SEPARATOR))
    is_menu = n_separators >= F.greatest(F.lit(2), n_chars / rules.menu_item_chars)
    is_short = n_chars <= rules.boilerplate_line_chars
    is_label = is_short & line.rlike(rf"(?iU)^\W*{_regex_alternation(MENU_LABELS)}\W*$")
    is_boilerplate = is_short & line.rlike(
        rf"(?iu){_regex_alternation(BOILERPLATE_PHRASES)}|^\s*©"
    )
    is_noisy = F.regexp_count(line, F.lit(_NOISE)) > n_chars * (
        rules.max_noise_percent / 100
    )
    return (
        F.when(is_label | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _evaluate_quality(
    text: Column, lines: Column, words: Column, rules: QualityRules
) -> Column:
    def count_chars(texts: Column) -> Column:
        return F.length(F.array_join(texts, "")).cast("long")

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule)).cast("long")

    n_words = F.size(words).cast("long")
    clean_lines = F.filter(lines, lambda line: line["rule"].isNull())["text"]

    def build_result(stats: Column) -> Column:
        n_repeat_words = stats["repeats"]
        total_chars = stats["total"]
        removed_chars = total_chars - stats["left"]
        is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        n_distinct_lines = F.size(F.array_distinct(lines["text"]))
        return F.struct(
            n_words.alias("n_words"),
            count_chars(words).alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
            (F.size(lines) - n_distinct_lines).cast("long").alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (100 * removed_chars <= rules.max_lost_percent * total_chars)
            ).alias("kept"),
            *(count_failed_lines(rule).alias(f"n_{rule}_lines") for rule in RULES),
            (removed_chars / F.greatest(total_chars, F.lit(1))).alias("lost_share"),
            F.array_join(clean_lines, "\n").alias("clean_text"),
        )

    metrics = F.struct(
        _count_repeated_words(words, rules.repeat_window_words)
        .cast("long")
        .alias("repeats"),
        count_chars(lines["text"]).alias("total"),
        count_chars(clean_lines).alias("left"),
    )
    return let(metrics, build_result)


def _count_repeated_words(words: Column, width: Column) -> Column:
    """Count the words covered by n-grams of `width` words that occur more than once in the text.

    Comparing n-gram hashes rules out most texts. For the rest, the n-grams themselves are sorted
    so that duplicates are adjacent.
    """

    def build_ngram(start: Column) -> Column:
        joined = F.array_join(F.slice(words, start, width), " ")
        return F.struct(joined.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                F.get(ngrams, i + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(width))
        )
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    n_ngrams = F.size(words) - width + 1
    starts = F.sequence(F.lit(1), n_ngrams)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    all_unique = (n_ngrams < 2) | (F.size(F.array_distinct(hashes)) == n_ngrams)
    return F.when(all_unique, 0).otherwise(exact_count)


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})"
