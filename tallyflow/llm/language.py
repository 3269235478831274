"""Compression-based language identification.

Each language is modeled by a raw-content zstandard dictionary of its words with the highest
document frequency. A text is compressed with every dictionary and assigned the language with the
smallest output. Texts are compressed block by block and the sizes are summed, because a
dictionary's savings per call are bounded and would be negligible for a long text. Words are
deduplicated within each block, because repeats cost the same in every language.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import (
    BROADCAST_BYTES,
    lot,
    valid_utf8_text,
    with_struct_fields,
)
from tallyflow.llm.tasks import Columns, rows_to_columns, map_rows

UNDETERMINED = "und"

# Try a fast compression level first and fall back to a higher one if there is no clear margin.
# At two bytes per letter, even a short word or syllable is worth a dictionary reference.
_ENCODINGS = (("utf-8", 4), ("utf-16-le", 16))
_CLEAR_MARGIN, _CLEAR_BYTES = 0.05, 12
# A block is a letter, the next 16,000 characters and the rest of its last word. An overlong run of
# letters continues in the next block. Possessive quantifiers avoid recursion in Java regexes.
_BLOCK = r"(?s)\p{L}.{0,16000}+[\p{L}\p{M}]{0,4000}+"
_FIELDS = "lang_pred STRING, margin DOUBLE, rejected BOOLEAN"


def learn_dictionaries(
    labeled_docs: DataFrame,
    dictionary_bytes: int = 64 << 10,
    sample_documents: int = 2_000,
) -> dict[str, str]:
    """Train a dictionary for each `lang` in the labeled documents, most frequent language first.

    Each dictionary is trained on about `sample_documents` full texts, sampled by row hash. Words
    are counted once per document so that repetitive junk does not dominate. Rows with a null
    `lang` are ignored. Raises ValueError if the dictionaries could exceed the broadcast limit.
    """
    labeled_docs = labeled_docs.filter(F.col("lang").isNotNull())
    max_languages = BROADCAST_BYTES // dictionary_bytes
    doc_counts = (
        labeled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: choose smaller dictionaries"
        )
    if not doc_counts:
        return {}

    languages = [lang for lang, _ in doc_counts]
    sample_rates = F.map_from_arrays(
        F.lit(languages), F.lit([sample_documents / n for _, n in doc_counts])
    )
    word = F.explode(_distinct_words(valid_utf8_text())).alias("word")
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.length("word"), "word"
    )
    # Put the most frequent words last, where dictionary references are cheapest.
    words_rarest_first = F.sort_array(
        F.collect_list(F.struct("filled", "word")), asc=False
    )["word"]
    contents = dict(
        labeled_docs.filter(lot("doc_id", "text") < sample_rates[F.col("lang")])
        .select("lang", word)
        .filter(F.octet_length("word").between(1, dictionary_bytes // 16))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(F.octet_length("word") + 1).over(frequency_window))
        .filter(F.col("filled") < dictionary_bytes)
        .groupBy("lang")
        .agg(F.array_join(words_rarest_first, " "))
        .take(max_languages)
    )
    return {lang: f" {contents.get(lang, '')} " for lang in languages}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, str], min_margin: float = 0.01
) -> DataFrame:
    """Add each document's predicted language `lang_pred`, its `margin`, and a `rejected` flag.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the second
    best, or over an empty dictionary if there is only one language. A text is rejected if its
    margin is below `min_margin`. Ties have margin 0 and resolve to the language listed first.

    If the text is null or has no letters, or there are no dictionaries, the row is labeled `und`
    with margin 0 and rejected. Each row is classified independently and in full, regardless of
    length or id. Output columns overwrite existing columns of the same name.
    """
    if (
        sum(len(content.encode()) for content in dictionaries.values())
        > BROADCAST_BYTES
    ):
        raise ValueError("the dictionaries are too large to broadcast")
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    blocks = F.regexp_extract_all(valid_utf8_text(), F.lit(_BLOCK), 0)
    lines = F.transform(blocks, lambda block: F.array_join(_distinct_words(block), " "))
    normalized_text = F.array_join(lines, "\n")
    return with_struct_fields(
        docs,
        map_rows(
            partial(_classify, broadcast_dicts, min_margin), _FIELDS, normalized_text
        ),
    )


def _distinct_words(text: Column) -> Column:
    """Return the distinct lowercased words (runs of letters) in order of first occurrence."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    return F.array_distinct(words)


def _classify(
    shared: Broadcast, min_margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    languages = list(shared.value)
    contents = list(shared.value.values())
    candidate_dicts = contents if len(contents) > 1 else [*contents, " "]
    compression_passes = [
        (
            encoding,
            [
                _compressor(content.encode(encoding), level)
                for content in candidate_dicts
            ],
        )
        for encoding, level in _ENCODINGS
    ]

    def predict_language(text: str) -> tuple[str, float, bool]:
        if not text or not languages:
            return UNDETERMINED, 0.0, True
        lines, predictions = text.split("\n"), []
        for encoding, compressors in compression_passes:
            # Pad with spaces so the compressor can match the last word, even in a very short text.
            blocks = [f" {line}{' ' * 32}".encode(encoding) for line in lines]
            sizes = [
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors
            ]
            best_idx = min(range(len(languages)), key=sizes.__getitem__)
            runner_up_size = min(sizes[:best_idx] + sizes[best_idx + 1 :])
            bytes_saved = max(runner_up_size - sizes[best_idx], 0)
            margin = bytes_saved / runner_up_size
            predictions.append((margin, best_idx))
            if bytes_saved >= _CLEAR_BYTES and margin >= max(_CLEAR_MARGIN, min_margin):
                break
        # The fast pass is only too coarse for short texts. For longer ones, use the larger margin.
        if len(lines) > 1:
            margin, best_idx = max(predictions, key=lambda prediction: prediction[0])
        return languages[best_idx], margin, margin < min_margin

    for batch in batches:
        yield rows_to_columns(list(map(predict_language, batch["text"].to_pylist())), 3)


def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=dictionary)
