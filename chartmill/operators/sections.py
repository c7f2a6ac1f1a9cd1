"""Extract sections and their lab lines, medications and patient details from parsed documents.

Each expression returns one array per document, whose elements include their ``section_idx``. A load can therefore
parse each document once and keep only typed columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.demographics import normalize_age, normalize_gender
from chartmill.functions.json_values import (
    ANY_OBJECT_TYPE,
    get_json_field,
    extract_fields_as_json,
    build_struct_type,
    variant_to_int,
)
from chartmill.functions.reuse import built_once
from chartmill.functions.text import join_notes
from chartmill.operators.documents import document_value
from chartmill.rules.profiles import SETTING_GROUPS, SourceProfiles
from chartmill.sources.schemas import CLAIM_DETAIL_COLUMNS

LAB_REPORT = "lab_report"
DISCHARGE_SUMMARY = "discharge_summary"
SECTION_KINDS = (LAB_REPORT, DISCHARGE_SUMMARY)

# Discharge fields that are copied unchanged, and those that hold lists of notes.
_DISCHARGE_TEXT_FIELDS = (
    "hospital_address",
    "doctor_name",
    "diagnosis",
    "brief_history",
    "general_examinations",
    "recommendations",
    "ward",
    "post_discharge_advice",
)
_DISCHARGE_NOTE_FIELDS = (
    "medicine_injections_investigation",
    "course_during_hospitalisation",
)

_RAW_PATIENT_FIELDS = ("patient_name", "age", "gender")
_LAB_REPORT_FIELDS = (
    *_RAW_PATIENT_FIELDS,
    "uhid",
    "lab_or_hospital_name",
    "bill_date",
    "reports_date",
)
_DISCHARGE_FIELDS = (
    *_RAW_PATIENT_FIELDS,
    "hospital_name",
    "admission_date",
    "discharge_date",
    *_DISCHARGE_TEXT_FIELDS,
)

_PATIENT_COLUMNS = ("patient_name", "age", "age_text", "age_years", "gender")
LAB_REPORT_DETAILS = (
    *_PATIENT_COLUMNS,
    "uhid",
    "lab_or_hospital_name",
    "hospital_name",
    "bill_date",
    "reports_date",
    "report_date",
    "basic_info_age",
    "basic_info_bill_date",
)
DISCHARGE_DETAILS = (
    *_PATIENT_COLUMNS,
    "hospital_name",
    *_DISCHARGE_TEXT_FIELDS,
    "admission_date",
    "discharge_date",
    *_DISCHARGE_NOTE_FIELDS,
)


@built_once
def section_list(profiles: SourceProfiles, body_type: str = ANY_OBJECT_TYPE) -> Column:
    """Return a non-null array of the objects in a document's section list, each with its original index.

    Fields: ``section_idx``, ``classifier``, ``section_status``, ``error_message`` and ``body``, which is parsed as
    ``body_type`` and is null on a schema mismatch.
    """

    def build_section(entry: Column, position: Column) -> Column:
        fields = {
            "section_idx": position,
            "classifier": F.when(
                entry["classifier"] != "", entry["classifier"]
            ).otherwise("unknown"),
            "section_status": entry["status"],
            "error_message": entry["errorMessage"],
            "body": entry["data"],
        }
        return F.when(F.isnotnull(entry), _struct(fields))

    list_type = f"array<{build_struct_type(('classifier', 'status', 'errorMessage'), data=body_type)}>"
    entries = profiles.switch(
        "envelope.response_details", lambda path: document_value(path, list_type)
    )
    return F.coalesce(F.array_compact(F.transform(entries, build_section)), F.array())


@built_once
def printed_sections(profiles: SourceProfiles) -> Column:
    """Return :func:`section_list` with each ``body`` serialised as canonical JSON: keys are sorted recursively, and
    whitespace and escapes are normalised. A body that is not an object becomes ``{}``.
    """

    def with_json_body(section: Column, body_json: Column) -> Column:
        return section.withField(
            "body", F.when(F.isnull(section["body"]), "{}").otherwise(body_json)
        )

    valid_file_text = F.when(F.isnotnull("payload"), F.col("file_text"))
    json_bodies = extract_fields_as_json(
        valid_file_text, profiles.switch("envelope.response_details"), "data"
    )
    return F.zip_with(
        section_list(profiles),
        F.coalesce(json_bodies, section_list(profiles, "string")["body"]),
        with_json_body,
    )


def route_sections(sections: DataFrame, profiles: SourceProfiles) -> DataFrame:
    """Add ``feeds``, the target fact table for each section's lines, or null. Requires a ``profile_name`` column."""
    is_lab, is_discharge = (
        F.col("classifier") == profiles.switch(f"classifiers.{kind}")
        for kind in SECTION_KINDS
    )
    return sections.withColumn(
        "feeds", F.when(is_lab, "lab_results").when(is_discharge, "medications")
    )


@built_once
def lab_lines(
    profiles: SourceProfiles, columns: tuple[str, ...] = SETTING_GROUPS["test_fields"]
) -> Column:
    """Extract the given raw ``columns`` from the lines of all lab reports, using the profile's field mapping."""
    # Parse the fields of all profiles in one pass over each line, then give them positional aliases, because
    # Spark field names are case-insensitive and JSON keys are not.
    field_types = {
        name: "string"
        for column in columns
        for name in profiles.values(f"test_fields.{column}")
    }
    field_types |= {
        name: "variant"
        for name in profiles.values("test_fields.page_no")
        if "page_no" in columns
    }
    aliases = {name: f"member_{index}" for index, name in enumerate(field_types)}

    def read_field(line: Column, column: str) -> Column:
        dtype = "variant" if column == "page_no" else "string"
        value = profiles.switch(
            f"test_fields.{column}", lambda name: line[aliases[name]].cast(dtype)
        )
        return variant_to_int(value) if column == "page_no" else value

    def extract_lines(layout: Mapping[str, str]) -> Column:
        list_field = layout["lab_fields.lines"]
        aliased_type = build_struct_type(
            **{aliases[n]: dtype for n, dtype in field_types.items()}
        )
        body_type = build_struct_type(
            **{list_field: f"array<{build_struct_type(**field_types)}>"}
        )
        return _extract_list_objects(
            _filter_sections_by_kind(profiles, layout, body_type, [LAB_REPORT]),
            lambda body: body[list_field].cast(f"array<{aliased_type}>"),
            "item_idx",
            lambda line: {column: read_field(line, column) for column in columns},
        )

    return profiles.by_layout(extract_lines)


@built_once
def medication_lines(profiles: SourceProfiles) -> Column:
    """Extract the raw medication lines from all discharge summaries."""

    def extract_medications(layout: Mapping[str, str]) -> Column:
        list_field = layout["discharge_fields.medications"]
        field_mapping = {
            column: layout[f"medication_fields.{column}"]
            for column in SETTING_GROUPS["medication_fields"]
        }
        body_type = build_struct_type(
            **{list_field: f"array<{build_struct_type(field_mapping.values())}>"}
        )
        return _extract_list_objects(
            _filter_sections_by_kind(profiles, layout, body_type, [DISCHARGE_SUMMARY]),
            lambda body: body[list_field],
            "med_idx",
            lambda line: {column: line[name] for column, name in field_mapping.items()},
        )

    return profiles.by_layout(extract_medications)


@built_once
def section_details(
    profiles: SourceProfiles, kinds: tuple[str, ...] = SECTION_KINDS
) -> Column:
    """Extract standardised ``CLAIM_DETAIL_COLUMNS`` per lab report and discharge summary, null where not applicable."""
    return profiles.by_layout(partial(_extract_section_details, profiles, kinds))


def _extract_section_details(
    profiles: SourceProfiles, kinds: Sequence[str], layout: Mapping[str, str]
) -> Column:
    lab_mapping = {
        column: layout[f"lab_fields.{column}"] for column in _LAB_REPORT_FIELDS
    }
    discharge_mapping = {
        column: layout[f"discharge_fields.{column}"] for column in _DISCHARGE_FIELDS
    }
    note_mapping = {
        column: layout[f"discharge_fields.{column}"]
        for column in _DISCHARGE_NOTE_FIELDS
    }
    patient_field = layout["lab_fields.patient"]

    def parse_section(section: Column) -> Column:
        is_lab = section["classifier"] == layout[f"classifiers.{LAB_REPORT}"]
        lab = F.when(is_lab, section["body"][patient_field])
        discharge = F.when(~is_lab, section["body"])
        dates = F.array(
            *(lab[lab_mapping[column]] for column in ("bill_date", "reports_date")),
            *(
                discharge[discharge_mapping[column]]
                for column in ("admission_date", "discharge_date")
            ),
        )
        base_fields = {
            "section_idx": section["section_idx"],
            "lab": lab,
            "stay": discharge,
        }
        age = normalize_age(
            F.coalesce(lab[lab_mapping["age"]], discharge[discharge_mapping["age"]])
        )
        return _struct(
            base_fields | {"dates": F.transform(dates, profiles.parse_date), "age": age}
        )

    def build_details(entry: Column) -> Column:
        lab = {column: entry["lab"][name] for column, name in lab_mapping.items()}
        discharge = {
            column: entry["stay"][name].cast("string")
            for column, name in discharge_mapping.items()
        }
        dates, age = entry["dates"], entry["age"]
        fields = (
            lab
            | discharge
            | {
                column: F.coalesce(lab[column], discharge[column])
                for column in _RAW_PATIENT_FIELDS
            }
        )
        fields |= {
            "age_text": age["age_text"],
            "age_years": age["age_years"],
            "gender": normalize_gender(fields["gender"]),
            "hospital_name": F.coalesce(
                lab["lab_or_hospital_name"], discharge["hospital_name"]
            ),
            "bill_date": dates[0],
            "reports_date": dates[1],
            "report_date": dates[1],
            "admission_date": dates[2],
            "discharge_date": dates[3],
            "basic_info_age": lab["age"],
            "basic_info_bill_date": lab["bill_date"],
        }
        fields |= {
            column: _join_notes(entry["stay"][name])
            for column, name in note_mapping.items()
        }
        return _struct(
            {"section_idx": entry["section_idx"]}
            | {column: fields[column] for column in CLAIM_DETAIL_COLUMNS}
        )

    nested_types = dict.fromkeys(note_mapping.values(), "variant") | {
        patient_field: build_struct_type(lab_mapping.values())
    }
    sections = _filter_sections_by_kind(
        profiles,
        layout,
        build_struct_type(discharge_mapping.values(), **nested_types),
        kinds,
    )
    return F.transform(F.transform(sections, parse_section), build_details)


def _join_notes(note: Column) -> Column:
    """Concatenate an array of notes into one string; return a single string unchanged."""
    return F.coalesce(
        join_notes(get_json_field(note, as_type="array<string>")), get_json_field(note)
    )


def _extract_list_objects(
    sections: Column,
    get_list: Callable[[Column], Column],
    index_name: str,
    get_fields: Callable[[Column], dict[str, Column]],
) -> Column:
    """Flatten the objects in a list field of each section's body. Non-objects are skipped but still take an index."""

    def extract_objects(section: Column) -> Column:
        def build_entry(entry: Column, position: Column) -> Column:
            index_fields = {"section_idx": section["section_idx"], index_name: position}
            return F.when(F.isnotnull(entry), _struct(index_fields | get_fields(entry)))

        return F.transform(get_list(section["body"]), build_entry)

    return F.array_compact(
        F.flatten(F.array_compact(F.transform(sections, extract_objects)))
    )


def _filter_sections_by_kind(
    profiles: SourceProfiles,
    layout: Mapping[str, str],
    body_type: str,
    kinds: Sequence[str],
) -> Column:
    classifiers = [layout[f"classifiers.{kind}"] for kind in kinds]
    return F.filter(
        section_list(profiles, body_type),
        lambda section: section["classifier"].isin(classifiers),
    )


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
