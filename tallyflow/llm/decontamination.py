"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each item is split into sliding windows, represented as sets of shingles with their offsets. If a
document span must contain `needed` of a window's `n` shingles, it must contain one of any
`n - needed + 1` of them. So only that many, the rarest in the corpus, are joined (Chaudhuri et al.,
"A primitive operator for similarity joins", 2006). The offset of a matching shingle aligns the
window with the document, and the candidate is then verified word by word.

Only DataFrame functions are used. If the benchmark's measured size allows it to be broadcast, the
search scans the corpus twice, for the counts and for the join, and shuffles no text.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.binding import let
from tallyflow.llm.frames import (
    KEY,
    broadcast_if_small,
    fits_broadcast,
    keyed_texts,
    materialize,
    materialize_and_clean_up,
    text_or_empty,
    join_findings,
)

SHINGLE_WORDS = 3

# Listed individually, the separators compile to a bit set. Ranges would be tested sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    min_containment: float = 1.0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark `items` (`item_id`, `text`).

    Words are runs of ASCII alphanumerics and non-ASCII characters, with only A to Z lowercased.
    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a span of equal length that has at least `min_containment` of its shingles at the same
    offsets; 1.0 requires an exact match. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `hit_spans`: the matches as sorted, half-open ranges of word positions;
    - `item_ids`: the sorted ids of the items with a matching window;
    - `contaminated`: whether `n_hit` is positive and at least `min_hit_percent` of `n_words`.

    Null and empty texts have no words and no windows. Items may be duplicated or share an id, which
    is listed once; an item with a null id counts toward hits but is not listed. Every document row
    is returned regardless of id or length, and result columns replace those of the same name.
    """
    threshold = Fraction(str(min_containment))
    if not 0 < threshold <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")

    def find_matches() -> DataFrame:
        item_windows = materialize(_item_windows(items, window_words))
        candidates = _find_candidates(
            keyed_texts(docs), item_windows.select("window").distinct(), threshold
        )
        return _aggregate_per_document(
            materialize(candidates).filter(_is_contained(threshold)), item_windows
        )

    def build_result(finding: Column) -> Column:
        n_hit = F.coalesce(finding["n_hit"], F.lit(0)).cast("long")
        has_enough_hits = 100 * n_hit >= min_hit_percent * F.col("n_words")
        return F.struct(
            n_hit.alias("n_hit"),
            *(
                F.coalesce(finding[name], F.array()).alias(name)
                for name in ("hit_spans", "item_ids")
            ),
            ((n_hit > 0) & has_enough_hits).alias("contaminated"),
        )

    with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    )
    return join_findings(
        with_counts,
        materialize_and_clean_up(docs.sparkSession, find_matches),
        build_result,
    )


def _words() -> Column:
    text = F.col("text")
    translated = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    # `lower` is much faster, but it also changes non-ASCII letters, so use it only on ASCII text.
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
    return F.regexp_extract_all(lower, F.lit(_WORD), 0).alias("words")


def _window_starts(n_words: Column, width: Column) -> Column:
    """Return the zero-based start of each window of `width` words. Assumes `n_words >= width`."""
    return F.sequence(F.lit(0), n_words - width)


def _shingle_width(n_words: Column) -> Column:
    return F.least(n_words, F.lit(SHINGLE_WORDS))


def _max_missing_shingles(n_words: Column, threshold: Fraction) -> Column:
    """Return how many of a window's shingles may be missing from a match."""
    n_shingles = (n_words - _shingle_width(n_words) + 1).cast("long")
    return F.floor(
        n_shingles
        * (threshold.denominator - threshold.numerator)
        / threshold.denominator
    )


def _shingle_hash(start: Column, width: Column) -> Column:
    """Hash `width` consecutive elements of the `words` column, beginning at `start`."""
    parts = (F.when(width > i, F.get("words", start + i)) for i in range(SHINGLE_WORDS))
    return F.xxhash64(width, *parts).alias("shingle")


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (`item_id`, `window`) pairs, with each window as space-separated words."""
    n_words = F.size("words")
    start = F.explode(
        _window_starts(n_words, F.least(n_words, F.lit(window_words)))
    ).alias("start")
    window = F.array_join(F.slice("words", F.col("start") + 1, window_words), " ")
    tokenized = items.select("item_id", _words()).filter(n_words > 0)
    return (
        tokenized.select("*", start)
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _find_candidates(
    texts: DataFrame, windows: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join on prefix shingles to get each candidate's `window`, `start` and `actual` words."""
    length, width = F.col("length"), F.col("width")
    window_shingles = materialize(
        windows.withColumn("words", F.split("window", " "))
        .withColumn("length", F.size("words"))
        .withColumn("width", _shingle_width(length))
        .withColumn("offset", F.explode(_window_starts(length, width)))
        .select(
            "window", "length", "width", "offset", _shingle_hash(F.col("offset"), width)
        )
    )
    widths = [
        row.width
        for row in window_shingles.select("width").distinct().take(SHINGLE_WORDS)
    ]
    benchmark_shingles = broadcast_if_small(
        window_shingles.select("shingle").distinct()
    )
    doc_shingles = _explode_shingles(texts, widths)
    postings = doc_shingles.select("shingle").join(
        benchmark_shingles, "shingle", "left_semi"
    )

    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    prefixes = materialize(
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= _max_missing_shingles(length, threshold) + 1)
        .filter(F.col("frequency").isNotNull())
        .select("shingle", "window", "length", "offset")
    )

    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    if fits_broadcast(prefixes):
        candidates = doc_shingles.join(F.broadcast(prefixes), "shingle").filter(
            in_bounds
        )
    else:
        # Join positions back to the documents to avoid shuffling `words` with every shingle.
        joined = doc_shingles.drop("words").join(prefixes, "shingle").filter(in_bounds)
        positions = F.collect_set(
            F.struct("position", "offset", "window", "length")
        ).alias("places")
        candidate_docs = texts.join(
            materialize(joined.groupBy(*KEY).agg(positions)), KEY
        )
        candidates = candidate_docs.select(*KEY, _words(), "places").select(
            *KEY, "words", F.inline("places")
        )
    actual = F.slice("words", start + 1, length).alias("actual")
    return candidates.select(*KEY, start.alias("start"), "window", actual)


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into shingles of the given widths. An inner explode would tokenize twice."""
    exploded_width = F.explode(F.lit(widths).cast("array<int>")).alias("width")
    return (
        texts.select(*KEY, _words())
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select("*", exploded_width)
        .select(
            *KEY,
            "words",
            "position",
            F.size("words").alias("n_words"),
            _shingle_hash(F.col("position"), F.col("width")),
        )
    )


def _is_contained(threshold: Fraction) -> Column:
    """Check whether `actual` contains enough of the shingles of `window` at the same offsets."""

    def meets_threshold(word_matches: Column) -> Column:
        length = F.size(word_matches)
        width = _shingle_width(length)
        shingles = F.transform(
            _window_starts(length, width), lambda i: F.slice(word_matches, i + 1, width)
        )
        mismatched = F.filter(
            shingles, lambda shingle: F.array_contains(shingle, False)
        )
        return F.size(mismatched) <= _max_missing_shingles(length, threshold)

    word_matches = F.zip_with(F.split("window", " "), "actual", lambda x, y: x == y)
    return let(word_matches, meets_threshold)


def _aggregate_per_document(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    def accumulate_coverage(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        total = acc["total"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(total.alias("total"), end.alias("end"))

    end = F.col("start") + F.size(F.split("window", " "))
    spans = F.sort_array(F.collect_set(F.struct("start", end.alias("end"))))
    initial = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    hits = (
        matches.groupBy(*KEY)
        .agg(spans.alias("hit_spans"))
        .withColumn(
            "n_hit", F.aggregate("hit_spans", initial, accumulate_coverage)["total"]
        )
    )
    matched_items = (
        matches.select(*KEY, "window").distinct().join(item_windows, "window")
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return hits.join(matched_items.groupBy(*KEY).agg(item_ids), KEY)
