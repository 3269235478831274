"""Test helpers for building small logs and comparing results."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.sources.records import RECORD_SCHEMA
from tallyflow.streaming.application import Application, Locations

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SENT_MS = 1_741_000_000_000


def ms_to_datetime(ms: float) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def record(seq: int, value, key=None, sent_ms: float = SENT_MS) -> tuple:
    return seq, key, value, ms_to_datetime(sent_ms)


def numbered(values) -> list[tuple]:
    """Build records with null keys and sequence numbers assigned in input order."""
    return [record(seq, value) for seq, value in enumerate(values)]


def transaction(name, amount, time_ms: int = 0) -> str:
    timestamp = (
        ms_to_datetime(time_ms)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
    return json.dumps(
        {"name": name, "amount": amount, "time": timestamp}, separators=(",", ":")
    )


def create_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows, schema: str = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def deliver(directory, rows, schema: str = RECORD_SCHEMA) -> str:
    """Atomically write rows to a new Parquet file in the directory, simulating a producer."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    staging_path = Path(directory, f"_{uuid.uuid4().hex}")
    pq.write_table(create_arrow_table(rows, schema), staging_path)
    staging_path.rename(staging_path.with_name(f"part{staging_path.name}.parquet"))
    return str(directory)


def create_locations(root: Path) -> Locations:
    (root / "input").mkdir(parents=True)
    return Locations(*(str(root / name) for name in ("input", "output", "checkpoint")))


def feed(application: Application, *batches, schema: str = RECORD_SCHEMA) -> None:
    """Write each batch to the input directory and process it in a separate application run."""
    for rows in batches:
        deliver(application.at.input, rows, schema)
        application.catch_up()


@contextmanager
def with_settings(spark: SparkSession, settings: dict):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = _to_comparable_rows((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_comparable_rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, comparing doubles exactly."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_counts = Counter(_to_comparable_rows(actual))
    expected_counts = Counter(_to_comparable_rows(expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:5], missing[:5]) == ([], [])


def _to_comparable_rows(table: pa.Table) -> list[tuple]:
    """Convert a table to row tuples, replacing NaN with a string because NaN != NaN."""
    columns = (
        ["NaN" if v != v else v for v in column.to_pylist()] for column in table.columns
    )
    return list(zip(*columns))
