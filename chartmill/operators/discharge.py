"""Transformations for discharge summaries that arrive as table rows rather than inside documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartmill.functions.demographics import normalize_age, normalize_gender
from chartmill.operators.facts import claim_id
from chartmill.operators.merge import collapse_updates
from chartmill.rules import SourceProfiles

_COPIED_DETAILS = ("patient_name", "hospital_name", "doctor_name", "ward", "diagnosis")
STAY_DETAILS = (
    *_COPIED_DETAILS,
    "age_years",
    "gender",
    "admission_date",
    "discharge_date",
)


def standardise_stay_dates(summaries: DataFrame, profiles: SourceProfiles) -> DataFrame:
    """Add ``admission_date`` and ``discharge_date``, parsed with the date formats of each row's ``source_system``."""
    date_columns = {
        f"{event}_date": profiles.parse_date(f"{event}_text")
        for event in ("admission", "discharge")
    }
    with_profile = summaries.withColumn(
        "profile_name", profiles.choose("source_system")
    )
    return with_profile.withColumns(date_columns).drop("profile_name")


def build_claim_updates(summaries: DataFrame, profiles: SourceProfiles) -> DataFrame:
    """Merge the summaries, in ``section_id`` order, into one update per claim ``id``.

    A ``STAY_DETAILS`` column is null only if none of the document's summaries provides a value.
    """
    updates = standardise_stay_dates(summaries, profiles).withColumns(
        {
            "id": claim_id(),
            "age_years": normalize_age("age")["age_years"],
            "gender": normalize_gender("gender"),
        }
    )
    lineage_columns = ("document_id", "source_system", "consumer_client_id", "claim_no")
    merged = collapse_updates(
        updates.select("id", "section_id", *lineage_columns, *STAY_DETAILS),
        "section_id",
        STAY_DETAILS,
    )
    return merged.drop("section_id")
