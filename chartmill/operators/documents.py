"""Parsing of raw file text into validated documents with lineage columns. No parsing step requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.skew import ensure_min_parallelism
from chartmill.functions.arrays import let
from chartmill.functions.json_values import (
    ANY_OBJECT_TYPE,
    exceeds_parser_limits,
    get_json_field,
    parse_large_json,
)
from chartmill.functions.reuse import built_once
from chartmill.functions.text import empty_to_null, null_to_empty, normalize_newlines
from chartmill.rules.profiles import DEFAULT_PROFILE, SourceProfiles

UNREADABLE_FILE = "unreadable_file"
INVALID_ENCODING = "invalid_encoding"
MALFORMED_JSON = "malformed_json"
ROOT_NOT_OBJECT = "root_not_object"
# A valid object that exceeds Spark's limits: too deeply nested, too large, or with a key of over 50,000 characters.
JSON_BEYOND_LIMITS = "json_beyond_limits"

JSON_SUFFIX = ".json"
ENVELOPE_COLUMNS = ("trace_id", "correlation_id", "document_id", "status_code")
METADATA_COLUMNS = (
    "claim_no",
    "nt_code",
    "consumer_client_id",
    "destination_identifier",
)


def filter_json_files(files: DataFrame) -> DataFrame:
    """Return the files whose path ends in ``.json``."""
    return files.filter(F.col("file_path").endswith(JSON_SUFFIX))


def claims_to_files(claims: DataFrame) -> DataFrame:
    """Convert the claims' raw JSON to file rows, appending ``.json`` to every path so that none is filtered out."""
    file_columns = {
        "file_path": F.concat("file_gcs_path", F.lit(JSON_SUFFIX)),
        "raw_text": F.col("raw_json"),
    }
    return (
        ensure_min_parallelism(claims)
        .withColumns(file_columns)
        .select("id", "processed_at", *file_columns)
    )


def restore_file_paths(documents: DataFrame) -> DataFrame:
    """Strip the suffix that :func:`claims_to_files` appended to ``file_path``."""
    return documents.withColumn(
        "file_path", F.left("file_path", F.length("file_path") - len(JSON_SUFFIX))
    )


def hash_contents(files: DataFrame) -> DataFrame:
    """Add ``file_text``, which is ``raw_text`` with normalised line endings, and its ``content_hash``."""
    normalized = files.withColumn("file_text", normalize_newlines(F.col("raw_text")))
    return normalized.withColumn("content_hash", F.sha2("file_text", 256))


def validate_documents(files: DataFrame) -> DataFrame:
    """Parse the ``raw_text`` of each JSON file. Adds ``file_text``, ``content_hash``, ``reason`` and ``payload``.

    Valid files have a null ``reason`` and invalid files have a null ``payload``; a bad file never fails the job. Read
    the payload with :func:`document_value`.
    """
    hashed = hash_contents(filter_json_files(files))
    # Spark's parser ignores text after the first value. To detect it, parse [<text>,"<hash of text>"] with the hash as
    # a sentinel: no text contains its own hash, so it is the second element only if the text is one complete value.
    wrapped_json = F.concat(
        F.lit("["), "file_text", F.lit(',"'), "content_hash", F.lit('"]')
    )
    parse_failure_reason = (
        F.when(~exceeds_parser_limits(F.col("file_text")), MALFORMED_JSON)
        .when(F.col("file_text").rlike(r"\A\s*\{"), JSON_BEYOND_LIMITS)
        .otherwise(ROOT_NOT_OBJECT)
    )
    reason = (
        F.when(F.isnull("file_text"), UNREADABLE_FILE)
        .when(~F.is_valid_utf8("file_text"), INVALID_ENCODING)
        .when(
            ~get_json_field("payload", 1).eqNullSafe(F.col("content_hash")),
            parse_failure_reason,
        )
        .when(
            F.isnull(get_json_field("payload", 0, as_type=ANY_OBJECT_TYPE)),
            ROOT_NOT_OBJECT,
        )
    )
    parsed = F.coalesce(F.try_parse_json(wrapped_json), parse_large_json(wrapped_json))
    return (
        # The generator blocks predicate pushdown, so later filters reuse this parse instead of repeating it.
        hashed.withColumn("payload", F.explode(F.array(parsed)))
        .withColumn("reason", reason)
        .withColumn("payload", F.when(F.isnull("reason"), F.col("payload")))
    )


def usable(documents: DataFrame) -> DataFrame:
    return documents.filter(F.isnull("reason"))


def document_value(dotted_path: str, as_type: str = "string") -> Column:
    """Extract the value at a path such as ``data.packet.ref`` from a validated document. Only objects are traversed."""
    return get_json_field("payload", 0, *dotted_path.split("."), as_type=as_type)


def assign_profile(documents: DataFrame, profiles: SourceProfiles) -> DataFrame:
    """Add ``default_metadata``, the ``declared_source`` found in it, and the ``profile_name`` for further parsing."""
    declared_source = F.try_element_at(
        "default_metadata", F.lit(profiles.default["meta_keys.source_system"])
    )
    return (
        documents.withColumn(
            "default_metadata", _metadata_map(profiles.default["envelope.meta_details"])
        )
        .withColumn(
            "declared_source",
            F.coalesce(empty_to_null(declared_source), F.lit(DEFAULT_PROFILE)),
        )
        .withColumn("profile_name", profiles.choose("declared_source"))
    )


def extract_lineage(documents: DataFrame, profiles: SourceProfiles) -> DataFrame:
    """Add ``metadata``, ``source_system`` and the envelope and metadata ids, using the profile's field mappings."""

    def metadata_at(path: str) -> Column:
        return (
            F.col("default_metadata")
            if path == profiles.default["envelope.meta_details"]
            else _metadata_map(path)
        )

    metadata = profiles.switch("envelope.meta_details", metadata_at)
    return documents.withColumn("metadata", metadata).withColumns(
        _lineage_columns(profiles)
    )


def parse_documents(files: DataFrame, profiles: SourceProfiles) -> DataFrame:
    """Validate rows of ``file_path`` and ``raw_text``, assign profiles and extract lineage.

    Spark prunes any columns that are not selected.
    """
    return (
        validate_documents(files)
        .transform(assign_profile, profiles)
        .transform(extract_lineage, profiles)
    )


@built_once
def _lineage_columns(profiles: SourceProfiles) -> dict[str, Column]:
    def metadata_value(name: str) -> Column:
        return F.try_element_at("metadata", profiles.switch(f"meta_keys.{name}"))

    return (
        {
            name: profiles.switch(f"envelope.{name}", document_value)
            for name in ENVELOPE_COLUMNS
        }
        | {
            "source_system": F.coalesce(
                empty_to_null(metadata_value("source_system")), "declared_source"
            )
        }
        | {name: metadata_value(name) for name in METADATA_COLUMNS}
    )


@built_once
def _metadata_map(path: str) -> Column:
    """Convert an array of key-value entries to a map, skipping keyless entries and keeping the last value per key."""

    def with_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"),
            position.alias("position"),
            null_to_empty(entry["value"]).alias("value"),
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: entry["key"]
            != null_to_empty(F.get(sorted_entries, i + 1)["key"]),
        )

    entries = F.transform(
        document_value(path, "array<struct<key: string, value: string>>"), with_position
    )
    deduplicated = let(
        F.sort_array(F.filter(entries, lambda entry: entry["key"] != "")),
        keep_last_per_key,
    )
    return F.map_from_entries(
        F.transform(deduplicated, lambda entry: F.struct(entry["key"], entry["value"]))
    )
