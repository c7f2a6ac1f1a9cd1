"""Reference implementation for parsing a single raw input file."""

import json

from tests.model.values import digest, join_notes, parse_age, parse_date, parse_gender

TAG_COLUMNS = ("claim_no", "nt_code", "consumer_client_id", "destination_identifier")
LINEAGE_FIELDS = (
    "document_id",
    "trace_id",
    "correlation_id",
    "source_system",
    *TAG_COLUMNS,
)
DISCHARGE_TEXT_FIELDS = (
    "patient_name age hospital_name hospital_address doctor_name diagnosis brief_history general_examinations "
    "recommendations ward post_discharge_advice"
).split()


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def get_by_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def enumerate_objects(value):
    return (
        [(idx, entry) for idx, entry in enumerate(value) if isinstance(entry, dict)]
        if isinstance(value, list)
        else []
    )


def iter_typed_paths(value, path):
    type_names = {
        dict: "object",
        list: "list",
        str: "text",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names.get(type(value), "number")
    for name, child in value.items() if isinstance(value, dict) else ():
        yield from iter_typed_paths(child, f"{path}.{name}")
    for child in value if isinstance(value, list) else ():
        yield from iter_typed_paths(child, f"{path}[]")


def extract_tags(root, path):
    entries = (
        (as_text(entry.get("key")), as_text(entry.get("value")))
        for _, entry in enumerate_objects(get_by_path(root, path))
    )
    return {key: value or "" for key, value in entries if key}


def parse_file(file, rules):
    text = file["raw_text"].replace("\r\n", "\n").replace("\r", "\n")
    document = (
        file
        | dict.fromkeys(LINEAGE_FIELDS)
        | {"file_text": text, "content_hash": digest(text), "sections": []}
    )
    try:
        root = json.loads(text)
    except ValueError:
        return document | {"reason": "malformed_json"}
    if not isinstance(root, dict):
        return document | {"reason": "root_not_object"}

    default_profile_tags = extract_tags(
        root, rules.setting("default", "envelope", "meta_details")
    )
    declared_source = (
        default_profile_tags.get(rules.setting("default", "meta_keys", "source_system"))
        or "default"
    )
    profile = rules.profile_name(declared_source)
    tags = extract_tags(root, rules.setting(profile, "envelope", "meta_details"))
    document |= {
        "reason": None,
        "first_tags": default_profile_tags,
        "declared_source": declared_source,
        "profile_name": profile,
    }
    document["source_system"] = (
        tags.get(rules.setting(profile, "meta_keys", "source_system"))
        or declared_source
    )
    for name in TAG_COLUMNS:
        document[name] = tags.get(rules.setting(profile, "meta_keys", name))
    for name in ("trace_id", "correlation_id", "document_id", "status_code"):
        document[name] = as_text(
            get_by_path(root, rules.setting(profile, "envelope", name))
        )
    document["sections"] = [
        {
            "file_path": file["file_path"],
            "section_idx": idx,
            "classifier": as_text(entry.get("classifier")) or "unknown",
            "section_status": as_text(entry.get("status")),
            "error_message": as_text(entry.get("errorMessage")),
            "body": entry["data"] if isinstance(entry.get("data"), dict) else {},
            "profile": profile,
        }
        for idx, entry in enumerate_objects(
            get_by_path(root, rules.setting(profile, "envelope", "response_details"))
        )
    ]
    for section in document["sections"]:
        section["identity"] = (
            section["classifier"],
            document["claim_no"],
            json.dumps(section["body"], sort_keys=True),
        )
    return document


def lab_lines(section, rules):
    for idx, entry in (
        enumerate_objects(section["body"].get("report_details"))
        if section["classifier"] == "lab_report"
        else ()
    ):
        field_names = ("test_name", "raw_result", "raw_unit", "raw_range", "page_no")
        *text_values, page = (
            entry.get(rules.setting(section["profile"], "test_fields", name))
            for name in field_names
        )
        row_key = {
            "file_path": section["file_path"],
            "section_idx": section["section_idx"],
            "item_idx": idx,
        }
        yield row_key | dict(zip(field_names, map(as_text, text_values))) | {
            "page_no": page if type(page) is int else None
        }


def extract_medications(section):
    medications = section["body"].get("dischargeMedications")
    if section["classifier"] != "discharge_summary" or not isinstance(
        medications, list
    ):
        return []
    field_mapping = {
        "medicine": "medicine",
        "dose": "dose",
        "frequency": "frequency",
        "medicine_type": "type",
    }
    return [
        {
            column: as_text(get_by_path(entry, field))
            for column, field in field_mapping.items()
        }
        for entry in medications
    ]


def extract_details(section, rules):
    date_formats = rules.setting(section["profile"], "date_formats")
    if section["classifier"] == "lab_report":
        return _extract_lab_details(
            lambda name: as_text(get_by_path(section["body"], f"basic_info.{name}")),
            date_formats,
        )
    if section["classifier"] == "discharge_summary":
        profile = rules.profiles[section["profile"]]
        field_mapping = profile.get("discharge_fields") or rules.profiles.get(
            profile["parent_profile"], {}
        ).get("discharge_fields")
        overrides = {
            column: as_text(section["body"].get(field))
            for column, field in (field_mapping or {}).items()
        }
        return _extract_discharge_details(section["body"], date_formats) | overrides
    return {}


def _extract_lab_details(get_field, date_formats):
    return (
        {
            name: get_field(name)
            for name in ("patient_name", "age", "uhid", "lab_or_hospital_name")
        }
        | parse_age(get_field("age"))
        | {
            "gender": parse_gender(get_field("gender")),
            "hospital_name": get_field("lab_or_hospital_name"),
            "bill_date": parse_date(get_field("bill_date"), date_formats),
            "reports_date": parse_date(get_field("reports_date"), date_formats),
            "report_date": parse_date(get_field("reports_date"), date_formats),
            "basic_info_age": get_field("age"),
            "basic_info_bill_date": get_field("bill_date"),
        }
    )


def _extract_discharge_details(body, date_formats):
    def get_field(name):
        first, *rest = name.split("_")
        return body.get(first + "".join(word.title() for word in rest))

    return (
        {name: as_text(get_field(name)) for name in DISCHARGE_TEXT_FIELDS}
        | parse_age(as_text(get_field("age")))
        | {"gender": parse_gender(as_text(get_field("gender")))}
        | {
            name: parse_date(as_text(get_field(name)), date_formats)
            for name in ("admission_date", "discharge_date")
        }
        | {
            name: join_notes(get_field(name))
            for name in (
                "medicine_injections_investigation",
                "course_during_hospitalisation",
            )
        }
    )
