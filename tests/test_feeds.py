"""Test streaming reads of an append-only Parquet table. Rows and file modification times are synthetic."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from chartmill.streaming.feeds import read_parquet_stream
from chartmill.streaming.notices import NOTIFICATION_SCHEMA
from chartmill.streaming.writers import start_stream
from tests.compare import collect_tuples


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    table_dir, rows = tmp_path / "manifest", []
    table_dir.mkdir()
    for name, days_old in (("fresh", 0), ("restored", 400), ("later", 0)):
        pq.write_table(pa.table({"file_path": [name]}), table_dir / f"{name}.parquet")
        os.utime(table_dir / f"{name}.parquet", (time.time() - days_old * 86_400,) * 2)
        stream_df = read_parquet_stream(spark, str(table_dir), NOTIFICATION_SCHEMA)
        checkpoint_dir = str(tmp_path / "progress")
        start_stream(
            stream_df,
            lambda batch_df, _: rows.extend(collect_tuples(batch_df, "file_path")),
            checkpoint_dir,
        ).awaitTermination()
    assert rows == [("fresh",), ("restored",), ("later",)]
