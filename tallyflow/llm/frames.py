"""DataFrame helpers shared by operators: document keys, materialization and result joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import with_defaults
from tallyflow.sources.scratch import create_scratch_folder, scratch_scope

# Composite key: the document id, plus a text hash to distinguish documents with the same id.
KEY = ["id", "variant"]
KEY_SCHEMA = "id BIGINT, variant INT"
# Maximum data size for which an operator adds a broadcast hint.
BROADCAST_BYTES = 32 << 20
# Words are delimited by ASCII whitespace unless an operator specifies otherwise.
WORD = r"[^ \t\n\x0B\f\r]+"

_LAST_ID = 2**63 - 1
_STEP_CONF_DEFAULTS = {
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def key_columns() -> list[Column]:
    """Derive the `KEY` columns from `doc_id` and `text`. They are never null."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return [doc_id.alias("id"), F.hash(text_or_empty()).alias("variant")]


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 with U+FFFD for character-level operators."""
    return F.make_valid_utf8(text_or_empty(column))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `KEY` and `text`, so no input column can collide with an operator's columns."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream use."""
    names = rows.select(struct_col).schema[0].dataType.names
    return rows.select(
        *_columns_except(rows, names), F.inline_outer(F.array(struct_col))
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join `findings` and add the fields `build_result` derives from each match (or null)."""
    key_col, finding_col = (
        "_" * max(map(len, docs.columns)) + name for name in ("key", "found")
    )
    # Compute the key before the join so that texts are shuffled only if the caller reads them.
    keyed = docs.withColumn(key_col, F.struct(*key_columns()))
    join_condition = [
        F.col(key_col)[field] == F.col(finding_col)[field] for field in KEY
    ]
    joined = keyed.join(
        findings.select(F.struct("*").alias(finding_col)), join_condition, "left"
    )
    return with_struct_fields(joined, build_result(F.col(finding_col))).drop(
        key_col, finding_col
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to the shared scratch folder and reload them, so they survive executor loss."""
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "step"), *partition_by
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch data."""
    path = create_scratch_folder(spark, "outcome")
    with scratch_scope(spark):
        return _write_and_reload(compute(), path)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check if materialized rows of numbers, numeric arrays and text fit in `BROADCAST_BYTES`."""
    text_sizes = (
        F.octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    array_sizes = (
        8 * F.array_size(name) + 16
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    )
    column_sizes = (F.coalesce(size, F.lit(0)) for size in (*text_sizes, *array_sizes))
    total_bytes = rows.agg(
        F.sum(sum(column_sizes, F.lit(8 * len(rows.columns) + 8)))
    ).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**53)) / 2**53


def _write_and_reload(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    with with_defaults(rows.sparkSession, _STEP_CONF_DEFAULTS):
        rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _columns_except(rows: DataFrame, names: list[str]) -> list[Column]:
    remaining = (name for name in rows.columns if name.lower() not in names)
    return [F.col("`" + name.replace("`", "``") + "`") for name in remaining]
