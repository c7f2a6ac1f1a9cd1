"""Field mappings and date formats for each source system."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from operator import itemgetter
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.functions.arrays import let
from chartmill.functions.dates import parse_date_with_formats, infer_date
from chartmill.functions.text import strip

DEFAULT_PROFILE = "default"

# Default names of the two section types and their body fields. A profile can override any of them.
STANDARD_LAYOUT = {
    "classifiers": {
        "lab_report": "lab_report",
        "discharge_summary": "discharge_summary",
    },
    "lab_fields": {
        "lines": "report_details",
        "patient": "basic_info",
        "patient_name": "patient_name",
        "age": "age",
        "gender": "gender",
        "uhid": "uhid",
        "lab_or_hospital_name": "lab_or_hospital_name",
        "bill_date": "bill_date",
        "reports_date": "reports_date",
    },
    "discharge_fields": {
        "medications": "dischargeMedications",
        "patient_name": "patientName",
        "age": "age",
        "gender": "gender",
        "hospital_name": "hospitalName",
        "hospital_address": "hospitalAddress",
        "doctor_name": "doctorName",
        "diagnosis": "diagnosis",
        "brief_history": "briefHistory",
        "general_examinations": "generalExaminations",
        "recommendations": "recommendations",
        "ward": "ward",
        "post_discharge_advice": "postDischargeAdvice",
        "admission_date": "admissionDate",
        "discharge_date": "dischargeDate",
        "medicine_injections_investigation": "medicineInjectionsInvestigation",
        "course_during_hospitalisation": "courseDuringHospitalisation",
    },
    "medication_fields": {
        "medicine": "medicine",
        "dose": "dose",
        "frequency": "frequency",
        "medicine_type": "type",
    },
}
SETTING_GROUPS = {
    "envelope": (
        "trace_id",
        "correlation_id",
        "document_id",
        "status_code",
        "response_details",
        "meta_details",
    ),
    "meta_keys": (
        "claim_no",
        "nt_code",
        "source_system",
        "consumer_client_id",
        "destination_identifier",
    ),
    "test_fields": ("test_name", "raw_result", "raw_unit", "raw_range", "page_no"),
    **{group: tuple(names) for group, names in STANDARD_LAYOUT.items()},
}
SETTING_NAMES = (
    *(f"{group}.{name}" for group, names in SETTING_GROUPS.items() for name in names),
    "date_formats",
)


class SourceProfiles:
    """Resolves inheritance between ``source_profiles`` rows and builds column expressions from their settings.

    Settings are taken from the source's own row, falling back to its parent's row and then the default row.
    Inheritance is one level deep, and an unknown parent is ignored. Settings become literals in the query plan, so
    JSON paths and date patterns are compiled once rather than per row, and no join is needed.
    """

    def __init__(self, rows: Iterable[Mapping[str, Any]]):
        rows_by_source = {row["source_system"]: row for row in rows}
        declared = {
            source: _get_declared_settings(row)
            for source, row in rows_by_source.items()
        }
        self.default = _get_declared_settings(STANDARD_LAYOUT) | declared.get(
            DEFAULT_PROFILE, {}
        )
        missing = [setting for setting in SETTING_NAMES if setting not in self.default]
        if missing:
            raise ValueError(
                f"The '{DEFAULT_PROFILE}' source profile lacks: {', '.join(missing)}"
            )
        self.resolved = {
            source: self.default
            | declared.get(row.get("parent_profile"), {})
            | declared[source]
            for source, row in sorted(rows_by_source.items())
        }

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SourceProfiles) and self.resolved == other.resolved

    def __hash__(self) -> int:
        return hash(tuple(self.resolved))

    def values(self, setting: str) -> list[Any]:
        """Return the sorted distinct values of a setting across all profiles."""
        return sorted({settings[setting] for settings in self.resolved.values()})

    def choose(self, source_system: Column | str) -> Column:
        """Return the name of the profile matching a source (case-sensitive), falling back to the default profile."""
        name = strip(source_system)
        return F.when(name.isin(*self.resolved), name).otherwise(DEFAULT_PROFILE)

    def switch(
        self, setting: str, build_expr: Callable[[Any], Column] = F.lit
    ) -> Column:
        """Apply ``build_expr`` to the setting's value in the profile named by each row's ``profile_name`` column."""
        return self._switch(itemgetter(setting), build_expr)

    def by_layout(self, build_expr: Callable[[Mapping[str, str]], Column]) -> Column:
        """Like :meth:`switch`, but for all ``STANDARD_LAYOUT`` settings at once. Most sources share one layout."""
        names = list(_get_declared_settings(STANDARD_LAYOUT))
        return self._switch(
            itemgetter(*names),
            lambda values: build_expr(dict(zip(names, values, strict=True))),
        )

    def parse_date(self, raw_date: Column | str) -> Column:
        """Parse a date using the formats of the row's profile, falling back to format inference."""

        def parse(text: Column) -> Column:
            parsed_date = self.switch(
                "date_formats", lambda formats: parse_date_with_formats(text, formats)
            )
            return F.when(F.isnotnull(text), F.coalesce(parsed_date, infer_date(text)))

        return let(strip(raw_date), parse)

    def _switch(
        self,
        get_value: Callable[[Mapping[str, Any]], Any],
        build_expr: Callable[[Any], Column],
    ) -> Column:
        profiles_by_override: dict[Any, list[str]] = {}
        for name, settings in self.resolved.items():
            if get_value(settings) != get_value(self.default):
                profiles_by_override.setdefault(get_value(settings), []).append(name)
        default_expr = build_expr(get_value(self.default))
        case_expr = None
        for value, names in profiles_by_override.items():
            add_case = F.when if case_expr is None else case_expr.when
            case_expr = add_case(F.col("profile_name").isin(names), build_expr(value))
        return default_expr if case_expr is None else case_expr.otherwise(default_expr)


def _get_declared_settings(row: Mapping[str, Any]) -> dict[str, Any]:
    settings = {
        f"{group}.{name}": value
        for group in SETTING_GROUPS
        for name, value in (row.get(group) or {}).items()
    }
    if row.get("date_formats") is not None:
        settings["date_formats"] = tuple(
            entry for entry in row["date_formats"] if entry is not None
        )
    return {setting: value for setting, value in settings.items() if value is not None}
