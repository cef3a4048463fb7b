"""Helpers for building small input tables in tests."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sitemill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def at(minutes: float = 0, *, days: int = 0, microseconds: int = 0) -> datetime:
    """Return a timestamp at the given offset from 02:00 on Sunday, 9 March 2025."""
    return datetime(2025, 3, 9, 2) + timedelta(
        days=days, minutes=minutes, microseconds=microseconds
    )


def arrow_table(schema: str, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing columns are null."""
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in (field.split() for field in schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema: str, rows: list[tuple | dict]):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[tuple | dict]) -> str:
    """Append one Parquet file to each named table under `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(SCHEMAS[name], rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def count_rows_on_disk(directory: Path | str) -> int:
    """Count the rows in all Parquet files under a directory, including files no table references."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )
