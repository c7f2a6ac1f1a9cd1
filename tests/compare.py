"""Helpers for creating small DataFrames and comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


class LazyTables(dict):
    """Lazily loads the Parquet tables in a data directory as lists of dictionaries."""

    def __init__(self, folder):
        super().__init__()
        self.folder = Path(folder)

    def __missing__(self, name):
        return self.setdefault(
            name, pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. The data lives in the JVM, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_dicts(frame):
    return frame.toArrow().to_pylist()


def collect_tuples(frame, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row.values()) for row in collect_dicts(frame.select(*(columns or "*")))
    ]


def largest_share(frame):
    partition_sizes = [
        count
        for _, count in collect_tuples(
            frame.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_input_files(frame):
    return {Path(unquote(urlsplit(uri).path)) for uri in frame.inputFiles()}


def corrupt_input_files(frame):
    """Corrupt a DataFrame's input files so that a test can verify they are never read."""
    assert get_input_files(frame)
    for path in get_input_files(frame):
        path.write_bytes(b"spoilt on purpose, so that reading it would fail")


def assert_same_rows(actual, expected, columns):
    """Assert that the rows match on the given columns, ignoring order and floating-point rounding error."""
    actual_counts, expected_counts = (
        Counter(tuple(row[name] for name in columns) for row in rows)
        for rows in (actual, expected)
    )

    def non_float_sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    unexpected, missing = (
        sorted(rows.elements(), key=non_float_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"{columns}\nunexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        approx_row = [
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ]
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, approx_row)
            if a != b
        }
        assert not differences, f"{differences} in {actual_row}"
