"""Pseudonymised exports for external parties, with patient and claim identifiers replaced by tokens."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.skew import first_per_key, skew_join
from chartmill.functions.text import empty_to_null

_COMMON_COLUMNS = ("id", "document_id", "source_system", "claim_no", "processed_at")
_PATIENT_COLUMNS = (
    "gender",
    "age_years",
    "hospital_name",
    "diagnosis",
    "admission_date",
    "discharge_date",
)
_RESULT_COLUMNS = (
    "test_name_canonical",
    "result_value",
    "result_text",
    "unit_canonical",
    "test_analytics",
)
_MEDICATION_COLUMNS = ("medicine", "dose", "frequency")
# The block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def build_tokenised_records(
    claims: DataFrame, labs: DataFrame, medications: DataFrame, secret: str
) -> DataFrame:
    """Union claims, lab results and medications into one table, replacing claim and patient numbers with tokens.

    Lab and medication rows get their patient details from their document's claim, using the smallest id if there
    are several. Patient names and raw JSON are never read. The key derived from ``secret`` appears in query plans,
    so treat Spark's event logs as being as sensitive as the secret itself.
    """
    claim_rows = claims.select(
        F.lit("claim").alias("record_type"), *_COMMON_COLUMNS, "uhid", *_PATIENT_COLUMNS
    )
    lab_rows = labs.select(
        F.lit("lab_result").alias("record_type"), *_COMMON_COLUMNS, *_RESULT_COLUMNS
    )
    medication_rows = medications.select(
        F.lit("medication").alias("record_type"), *_COMMON_COLUMNS, *_MEDICATION_COLUMNS
    )
    patients = first_per_key(
        claims.select("document_id", "id", "uhid", *_PATIENT_COLUMNS),
        ["document_id"],
        ["id"],
    )
    lines = lab_rows.unionByName(medication_rows, allowMissingColumns=True)
    enriched_lines = skew_join(
        lines, patients.drop("id"), ["document_id"], ["id"], "left"
    )
    return claim_rows.unionByName(enriched_lines, allowMissingColumns=True).select(
        *("record_type", "id", "document_id", "source_system"),
        hmac_token(F.concat(F.lit("claim:"), empty_to_null("claim_no")), secret).alias(
            "claim_token"
        ),
        hmac_token(F.concat(F.lit("patient:"), empty_to_null("uhid")), secret).alias(
            "patient_token"
        ),
        *(*_PATIENT_COLUMNS, *_RESULT_COLUMNS, *_MEDICATION_COLUMNS, "processed_at"),
    )


def hmac_token(text: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of ``text``, or null for null. Unlike a plain hash, it resists enumerating ids."""
    if not secret:
        raise ValueError("Tokens need a secret.")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
        ),
        256,
    )
