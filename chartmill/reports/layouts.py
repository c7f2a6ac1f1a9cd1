"""JSON schema profiling per source, for writing source profiles and detecting schema drift."""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage
from chartmill.cluster.skew import skew_join
from chartmill.operators.documents import usable, validate_documents

_JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "text",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct(
        {"json_path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Count values and files per ``source_folder``, ``json_path`` and ``json_type``, with first and last landing times.

    Paths use dot notation, with ``[]`` marking list elements. Only usable files are counted, including duplicates,
    and ``source_files`` is the number of such files in the folder.
    """

    # Use a UDF because Spark expressions can't recurse and would need one pass over the files per nesting level.
    @F.arrow_udf(
        "array<struct<json_path: string, json_type: string, occurrences: bigint>>"
    )
    def extract_fields(texts: pa.Array) -> pa.Array:
        def count_values(text: str) -> list[tuple[str | None, str, int]]:
            counts = Counter()
            stack = [(None, json.loads(text, parse_int=float))]
            while stack:
                path, value = stack.pop()
                counts[path, _JSON_TYPES[type(value)]] += 1
                if isinstance(value, dict):
                    stack += [
                        (name if path is None else f"{path}.{name}", child)
                        for name, child in value.items()
                    ]
                elif isinstance(value, list):
                    stack += [(f"{path}[]", child) for child in value]
            return [
                (path and path.encode(errors="replace"), json_type, count)
                for (path, json_type), count in counts.items()
            ]

        return pa.array(
            [count_values(text.as_py()) for text in texts], _FIELD_COUNTS_TYPE
        )

    fields = usable(validate_documents(files)).select(
        "source_folder", "landed_at", F.inline(extract_fields("file_text"))
    )
    field_stats = fields.groupBy("source_folder", "json_path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    staged_stats = stage(field_stats, "census").frame
    file_counts = staged_stats.filter(F.isnull("json_path")).select(
        "source_folder", F.col("files").alias("source_files")
    )
    return skew_join(
        staged_stats.filter(F.isnotnull("json_path")),
        file_counts,
        ["source_folder"],
        ["json_path"],
    ).select(
        *("source_folder", "json_path", "json_type", "occurrences"),
        *("files", "source_files", "first_landed_at", "last_landed_at"),
    )
