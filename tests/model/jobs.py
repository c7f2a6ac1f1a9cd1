"""Expected output rows for each built-in job, as a method named after the job. Rows may have extra fields."""

import hmac
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from functools import cached_property
from itertools import combinations, product
from operator import itemgetter
from statistics import median

from chartmill.sources.schemas import WAREHOUSE_SCHEMAS
from tests.model import documents, values
from tests.model.rules import ReferenceRules, classify_by_bounds, split
from tests.model.store import ReferenceStore, count_outcomes, sort_by_path, judge

MAY = {day: datetime(2026, 5, day, tzinfo=timezone.utc) for day in range(1, 32)}
FIXED_TIMESTAMPS = dict.fromkeys(("processed_at", "ingested_at", "created_at"), MAY[4])
CELL_COLUMNS = ("test_name", "result_cell", "range_cell", "unit_cell", "analytics_cell")


def groups(rows, key):
    grouped = defaultdict(list)
    for row in rows:
        grouped[key(row)].append(row)
    return grouped


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if by_node[src] is not by_node[dst]:
            by_node[src].update(by_node[dst])
            by_node.update(dict.fromkeys(by_node[dst], by_node[src]))
    return by_node


def is_one_edit_apart(left, right):
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:idx] + long[idx + 1 :] == short for idx in range(len(long))
    )


def stem(test):
    return re.sub(r"[\W_]", "_", test)


def wide_rows(claims, labs, tests):
    """Yield one row per claim, with ``cells`` mapping each test that has a result to its five wide-table values."""
    results = groups(labs, itemgetter("document_id", "test_name_canonical"))
    for claim in claims:
        cells = {}
        for test in tests if claim["document_id"] is not None else ():
            if rows := results.get((claim["document_id"], test)):
                row = min(
                    rows,
                    key=lambda r: (
                        r["page_no"] is not None,
                        r["page_no"] or 0,
                        r["source_order"],
                        r["id"],
                    ),
                )
                result_cell = (
                    row["result_text"]
                    if row["result_value"] is None
                    else repr(row["result_value"])
                )
                cells[test] = (
                    test,
                    result_cell,
                    row["range_text"],
                    row["unit_canonical"],
                    row["test_analytics"],
                )
        yield {
            name: claim[name] for name in ("document_id", "claim_no", "source_system")
        } | {"cells": cells}


def merged(stored, updates):
    table = {row["id"]: row | {"outcome": "kept"} for row in stored}
    for update in updates:
        row = table.setdefault(
            update["id"], defaultdict(type(None), outcome="inserted")
        )
        row.update(update, outcome=row["outcome"].replace("kept", "updated"))
    return list(table.values())


class ExpectedResults:
    def __init__(self, tables):
        self.tables = tables
        self.rules = ReferenceRules(tables)

    @cached_property
    def files(self):
        json_files = (
            file
            for file in self.tables["landing_files"]
            if file["file_path"].endswith(".json")
        )
        return sort_by_path(
            documents.parse_file(file, self.rules) for file in json_files
        )

    @cached_property
    def usable(self):
        return [file for file in self.files if not file["reason"]]

    @cached_property
    def sections(self):
        return [section for file in self.usable for section in file["sections"]]

    @cached_property
    def lines(self):
        return [self.rules.interpret(line) for line in self.tables["lab_items"]]

    @cached_property
    def distinct_lines(self):
        return list({line["item_id"]: line for line in self.lines}.values())

    @cached_property
    def summaries(self):
        return sorted(self.tables["discharge_sections"], key=itemgetter("section_id"))

    @cached_property
    def first_load(self):
        return self._loaded(self.files)

    def _loaded(self, *batches):
        store = ReferenceStore(self.rules)
        for files in batches:
            store.load(files)
        return store

    def _is_unmatched(self, name):
        return (
            self.rules.exact(values.normalise_key(name))["normalization_method"] is None
        )

    def scan_json_files(self):
        return [
            f | {"path_rank": idx + 1, "size_bytes": len(f["raw_text"].encode())}
            for idx, f in enumerate(self.files)
        ]

    def validate_documents(self):
        return self.files

    def metadata_to_map(self):
        return [
            f | {"meta_key": key, "meta_value": value}
            for f in self.usable
            for key, value in f["first_tags"].items()
        ]

    def assign_source_profile(self):
        for file in self.usable:
            profile = file["profile_name"]
            yield file | {
                "trace_path": self.rules.setting(profile, "envelope", "trace_id"),
                "sections_path": self.rules.setting(
                    profile, "envelope", "response_details"
                ),
                "claim_key": self.rules.setting(profile, "meta_keys", "claim_no"),
                "name_field": self.rules.setting(profile, "test_fields", "test_name"),
                "unit_field": self.rules.setting(profile, "test_fields", "raw_unit"),
                "date_formats": "|".join(self.rules.setting(profile, "date_formats")),
            }

    def extract_lineage(self):
        return self.usable

    def explode_sections(self):
        target_tables = {
            "lab_report": "lab_results",
            "discharge_summary": "medications",
        }
        return [
            s
            | {
                "feeds": target_tables.get(s["classifier"]),
                "body_members": len(s["body"]),
            }
            for s in self.sections
        ]

    def route_sections(self):
        sources = {file["file_path"]: file["source_system"] for file in self.usable}
        by_route = groups(
            self.explode_sections(),
            lambda section: (sources[section["file_path"]], section["classifier"]),
        )
        return [
            rows[0] | {"source_system": source, "sections": len(rows)}
            for (source, _), rows in by_route.items()
        ]

    def explode_lab_items(self):
        return [
            line
            for section in self.sections
            for line in documents.lab_lines(section, self.rules)
        ]

    def lab_demographics(self):
        return [
            s | documents.extract_details(s, self.rules)
            for s in self.sections
            if s["classifier"] == "lab_report"
        ]

    def discharge_details(self):
        return [
            s | documents.extract_details(s, self.rules)
            for s in self.sections
            if s["classifier"] == "discharge_summary"
        ]

    def source_onboarding_check(self):
        for folder, files in groups(self.files, itemgetter("source_folder")).items():
            valid_files = [file for file in files if not file["reason"]]
            lines = [
                line
                for file in valid_files
                for s in file["sections"]
                for line in documents.lab_lines(s, self.rules)
            ]
            unmatched = [
                values.normalise_key(line["test_name"])
                for line in lines
                if self._is_unmatched(line["test_name"])
            ]
            yield {
                "source_folder": folder,
                "files": len(files),
                "unusable_files": len(files) - len(valid_files),
                "default_profile_files": sum(
                    file["profile_name"] == "default" for file in valid_files
                ),
                "no_id_files": sum(not file["document_id"] for file in valid_files),
                "no_section_files": sum(not file["sections"] for file in valid_files),
                "lab_lines": len(lines),
                "unmatched_lines": len(unmatched),
                "unmatched_names": len(set(unmatched)),
            }

    def dedup_file_content(self):
        for copies in groups(self.usable, itemgetter("content_hash")).values():
            for idx, file in enumerate(copies):
                yield file | {
                    "first_path": copies[0]["file_path"],
                    "reason": "duplicate_file_content" if idx else None,
                }

    def dedup_document_id(self):
        stored_ids = {
            claim["document_id"] for claim in self.tables["stored_claims"]
        } - {None, ""}
        for document_id, files in groups(
            self.usable, itemgetter("document_id")
        ).items():
            for idx, file in enumerate(files):
                reason = (
                    "duplicate_document_id"
                    if document_id and (idx or document_id in stored_ids)
                    else None
                )
                first_path = files[0]["file_path"] if document_id else None
                yield file | {
                    "in_warehouse": document_id in stored_ids,
                    "first_path": first_path,
                    "reason": reason,
                }

    def dedup_sections(self):
        for copies in groups(self.sections, itemgetter("identity")).values():
            first_occurrence = {
                "first_path": copies[0]["file_path"],
                "first_idx": copies[0]["section_idx"],
            }
            for idx, section in enumerate(copies):
                yield section | first_occurrence | {
                    "reason": "duplicate_section" if idx else None
                }

    def file_disposition(self):
        return self.first_load.outcomes

    def run_statistics(self):
        return [count_outcomes(self.first_load.outcomes)]

    def dedup_policy_comparison(self):
        policies = {"standard": {}, "section_per_document": {"per_document": True}}
        policies |= {
            f"no_{rule}": {"ignored": [f"duplicate_{rule}"]}
            for rule in ("file_content", "document_id", "section")
        }
        for name, options in policies.items():
            outcomes = list(judge(self.files, set(), **options))
            reason_counts = Counter(file["reason"] for file in outcomes)
            yield count_outcomes(outcomes) | {
                "policy": name,
                "content_rejects": reason_counts["duplicate_file_content"],
                "id_rejects": reason_counts["duplicate_document_id"],
                "sections_kept": sum(file["sections_kept"] for file in outcomes),
                "sections_dropped": sum(file["sections_dropped"] for file in outcomes),
            }

    def resend_families(self):
        document_ids = {file["file_path"]: file["document_id"] for file in self.usable}
        keys = {}
        for file in self.usable:
            section_keys = (section["identity"] for section in file["sections"])
            keys[file["file_path"]] = {
                (file["content_hash"],),
                file["document_id"],
                *section_keys,
            } - {None, ""}
        edges = (
            (src, dst)
            for src, dst in combinations(keys, 2)
            if not keys[src].isdisjoint(keys[dst])
        )
        for path, component in components(keys, edges).items():
            yield {
                "file_path": path,
                "family_path": min(component, key=lambda member: member.split("/")),
                "family_files": len(component),
                "family_documents": len(
                    {document_ids[member] for member in component} - {None, ""}
                ),
            }

    def match_test_names_exact(self):
        return [line | self.rules.exact(line["name_key"]) for line in self.lines]

    def match_test_names_fuzzy(self):
        return self.lines

    standardise_ranges = convert_units = classify_results = match_test_names_fuzzy

    def standardise_results(self):
        return [
            line | values.parse_result(line["raw_result"])
            for line in self.tables["lab_items"]
        ]

    def canonicalise_units(self):
        return [line | {"unit_original": line["raw_unit"]} for line in self.lines]

    def detect_composite_results(self):
        return [line for line in self.tables["lab_items"] if len(split(line)) > 1]

    def split_composite_results(self):
        return [part for line in self.tables["lab_items"] for part in split(line)]

    def standardise_lab_items(self):
        lines = sorted(self.tables["lab_items"], key=itemgetter("item_id"))
        return list(
            {
                row["id"]: row for line in lines for row in self.rules.results(line)
            }.values()
        )

    stream_lab_upsert = standardise_lab_items

    def clinic_quality(self):
        for rows in groups(
            self.standardise_lab_items(),
            itemgetter("source_system", "consumer_client_id"),
        ).values():
            class_counts = Counter(row["test_analytics"] for row in rows)
            unmapped_count = sum(
                row["test_name_canonical"] == "UNMAPPED" for row in rows
            )
            yield rows[0] | {
                "documents": len({row["document_id"] for row in rows} - {None, ""}),
                "lab_rows": len(rows),
                "invalid_results": class_counts["Invalid"],
                "outliers": class_counts["Outlier"],
                "unmapped_tests": unmapped_count,
                "fuzzy_matches": sum(
                    row["normalization_method"] in ("fuzzy", "fuzzy+split")
                    for row in rows
                ),
                "unmapped_rate": unmapped_count / len(rows),
                "invalid_rate": class_counts["Invalid"] / len(rows),
            }

    def unit_gap_report(self):
        in_target_unit = (
            line
            for line in self.distinct_lines
            if line["conversion"] in ("not_needed", "converted")
        )
        by_test = groups(in_target_unit, itemgetter("test_name_canonical"))
        unconverted = (
            line for line in self.distinct_lines if line["conversion"] == "no_rule"
        )
        for (test, _), rows in groups(
            unconverted, itemgetter("test_name_canonical", "source_unit")
        ).items():
            source_median = median(row["result_value"] for row in rows)
            target_median = (
                median(row["result_value"] for row in by_test[test])
                if by_test[test]
                else None
            )
            factor = (
                target_median / source_median
                if target_median is not None and source_median
                else None
            )
            yield rows[0] | {
                "n": len(rows),
                "median_value": source_median,
                "usual_value": target_median,
                "implied_factor": factor,
            }

    def unmatched_counts(self, lines):
        return Counter(
            values.normalise_key(line["test_name"])
            for line in lines
            if self._is_unmatched(line["test_name"])
        )

    def group_unmatched_names(self):
        counts = self.unmatched_counts(self.distinct_lines)
        pairs = combinations((key for key in counts if len(key) >= 6), 2)
        for key, group in components(
            counts, (pair for pair in pairs if is_one_edit_apart(*pair))
        ).items():
            yield {
                "name_key": key,
                "n": counts[key],
                "group_key": min(group, key=lambda member: (-counts[member], member)),
                "group_names": len(group),
                "group_items": sum(counts[member] for member in group),
            }

    def remap_unmapped_results(self):
        for row in self.tables["stored_labs"]:
            if row["test_name_canonical"] == "UNMAPPED":
                _, test, method, confidence = self.rules.fuzzy(
                    values.normalise_key(row["test_name_original"])
                ).values()
                if method not in ("empty", "unmapped"):
                    yield row | {
                        "new_test": test,
                        "new_method": method,
                        "new_confidence": confidence,
                    }

    def fuzzy_match_audit(self):
        fuzzy_lines = (
            line
            for line in self.distinct_lines
            if line["normalization_method"] == "fuzzy"
        )
        for lines in groups(fuzzy_lines, itemgetter("name_key")).values():
            labels = [
                line["reviewed_test"]
                for line in lines
                if line["reviewed_test"] is not None
            ]
            confirmed = labels.count(lines[0]["test_name_canonical"])
            yield lines[0] | {
                "lab_lines": len(lines),
                "confirmed": confirmed,
                "disputed": len(labels) - confirmed,
            }

    def date_order_audit(self):
        for source, summaries in groups(
            self.standardise_dates(), itemgetter("source_system")
        ).items():
            unambiguous, ambiguous = Counter(), Counter()
            for summary, event in product(summaries, ("admission", "discharge")):
                parsed = summary[f"{event}_date"]
                text = values.strip(summary[f"{event}_text"])
                match = parsed and re.match(r"(\d\d?)\D\d\d?\D\d{4}", text)
                if match and parsed.day != parsed.month:
                    (unambiguous if parsed.day > 12 else ambiguous)[
                        "day" if int(match[1]) == parsed.day else "month"
                    ] += 1
            minority_orders = [
                order
                for order in ambiguous
                if unambiguous[order] * 2 < unambiguous.total()
            ]
            yield {
                "source_system": source,
                "profile_name": self.rules.profile_name(source),
                "day_first_dates": unambiguous["day"],
                "month_first_dates": unambiguous["month"],
                "ambiguous_dates": ambiguous.total(),
                "misread_dates": sum(ambiguous[order] for order in minority_orders),
            }

    def standardise_ages(self):
        return [
            summary | values.parse_age(summary["age"]) for summary in self.summaries
        ]

    def standardise_genders(self):
        return [
            s
            | {
                "gender_original": s["gender"],
                "gender": values.parse_gender(s["gender"]),
            }
            for s in self.summaries
        ]

    def standardise_dates(self):
        for summary in self.summaries:
            formats = self.rules.setting(
                self.rules.profile_name(summary["source_system"]), "date_formats"
            )
            dates = {
                f"{event}_date": values.parse_date(summary[f"{event}_text"], formats)
                for event in ("admission", "discharge")
            }
            yield summary | dates

    def flatten_text_lists(self):
        return [
            s
            | {
                f"{name}_text": values.join_notes(s[name])
                for name in ("treatments", "course")
            }
            for s in self.summaries
        ]

    def map_medicines(self):
        return [
            s | row
            for s in self.summaries
            for row in self.rules.medications(s["document_id"], s["medications"])
        ]

    clean_medicine_names = map_medicines

    def unmapped_medicines(self):
        unmapped = (
            row for row in self.map_medicines() if row["match_method"] == "passthrough"
        )
        for key, rows in groups(unmapped, itemgetter("medicine_key")).items():
            spelling_counts = Counter(row["medication_medicine"] for row in rows)
            yield {
                "medicine_key": key,
                "n": len(rows),
                "documents": len({row["document_id"] for row in rows} - {None, ""}),
                "common_spelling": max(
                    sorted(spelling_counts), key=spelling_counts.get
                ),
            }

    def upsert_claims(self):
        overwrite_columns = (
            "document_id",
            "source_system",
            "consumer_client_id",
            "claim_no",
        )
        parts = zip(
            self.standardise_ages(),
            self.standardise_dates(),
            self.standardise_genders(),
        )
        rows = (
            age | dates | gender | {"id": values.digest("claim", age["document_id"])}
            for age, dates, gender in parts
        )
        updates = (
            {
                name: value
                for name, value in row.items()
                if value is not None or name in overwrite_columns
            }
            for row in rows
        )
        return merged(self.tables["stored_claims"], updates)

    def upsert_lab_results(self):
        return merged(self.tables["stored_labs"], self.standardise_lab_items())

    def upsert_medications(self):
        return merged(self.tables["stored_medications"], self.map_medicines())

    def quarantine_raw(self):
        return [file for file in self.scan_json_files() if file["reason"]]

    def dead_letter_append(self):
        stored = self.tables["stored_dead_letters"]
        logged_keys = set(map(itemgetter("file_path", "reason"), stored))
        new_failures = [
            file
            for file in self.quarantine_raw()
            if (file["file_path"], file["reason"]) not in logged_keys
        ]
        return [row | {"is_new": False} for row in stored] + [
            file | {"snippet": file["file_text"][:500], "is_new": True}
            for file in new_failures
        ]

    def reclassify_stored_results(self):
        for row in self.tables["stored_labs"]:
            test = self.rules.tests.get(row["test_name_canonical"])
            old_class = row["test_analytics"]
            is_quantitative = (
                test
                and test["value_type"] != "qualitative"
                and row["result_value"] is not None
            )
            if is_quantitative and old_class not in (
                "Invalid",
                classify_by_bounds(row, test),
            ):
                yield row | {
                    "old_class": old_class,
                    "new_class": classify_by_bounds(row, test),
                }

    def claim_tests_wide(self):
        for row in wide_rows(
            self.tables["stored_claims"], self.tables["stored_labs"], self.rules.tests
        ):
            cells = row.pop("cells")
            for test in self.rules.tests:
                row.update(zip(self._wide_columns(test), cells.get(test, [None] * 5)))
            yield row

    def wide_table_refresh(self):
        rows = list(self.claim_tests_wide())
        columns = dict.fromkeys(("document_id", "claim_no", "source_system"), False)
        for name, test in self.rules.tests.items():
            columns |= dict.fromkeys(
                self._wide_columns(name), test["value_type"] != "numeric"
            )
        for name, is_new in columns.items():
            non_null_count = sum(row[name] is not None for row in rows)
            yield {
                "column_name": name,
                "is_new": is_new,
                "filled_rows": non_null_count,
                "table_rows": len(rows),
            }

    @staticmethod
    def _wide_columns(test):
        return [
            stem(test) + suffix
            for suffix in ("", "_Result", "_Range", "_Unit", "_Analytics")
        ]

    def ingest_batch(self):
        return [ReferenceStore(self.rules).load(self.files)]

    def ingest_claims(self):
        return [row | FIXED_TIMESTAMPS for row in self.first_load.claims.values()]

    def ingest_lab_results(self):
        return [row | FIXED_TIMESTAMPS for row in self.first_load.labs.values()]

    def ingest_medications(self):
        return [row | FIXED_TIMESTAMPS for row in self.first_load.medications.values()]

    def ingest_dead_letters(self):
        return [row | FIXED_TIMESTAMPS for row in self.first_load.dead_letters]

    def ingest_wide_table(self):
        for row in wide_rows(
            self.first_load.claims.values(),
            self.first_load.labs.values(),
            self.rules.tests,
        ):
            for test, cells in (row["cells"] or {"": [None] * 5}).items():
                yield row | {"stem": stem(test)} | dict(zip(CELL_COLUMNS, cells))

    def hash_ledger_append(self):
        for file in self.first_load.outcomes:
            if file["kept"]:
                yield file | {"ledger": "file", "section_idx": -1, "classifier": None}
            for section in file["kept"]:
                yield file | section | {"ledger": "section", "content_hash": None}

    def ingest_replay(self):
        store = ReferenceStore(self.rules)
        return [store.load(self.files) for _ in range(3)]

    def ingest_incremental(self):
        batches = groups(
            self.files,
            lambda file: (file["landed_at"] >= MAY[2]) + (file["landed_at"] >= MAY[3]),
        )
        store = self._loaded(batches[0], batches[1], batches[2])
        return store.with_row_counts(store.outcomes)

    def ingest_restart(self):
        batches = groups(self.files, lambda file: file["landed_at"] >= MAY[2])
        store = self._loaded(batches[False], batches[True])
        return store.with_row_counts(store.claims.values(), "file_gcs_path")

    def ingest_stream(self):
        store = self._loaded(sorted(self.files, key=itemgetter("landed_at")))
        return store.with_row_counts(store.outcomes)

    def ingest_into_warehouse(self):
        return [ReferenceStore(self.rules).adopt(self.tables).load(self.files)]

    def run_log(self):
        stored = self.tables["stored_runs"]
        (counters,) = self.ingest_batch()
        return [
            *stored,
            counters | {"id": max(run["id"] for run in stored) + 1, "notes": None},
        ]

    def reprocess_dead_letters(self):
        dead_letters = sorted(self.tables["stored_dead_letters"], key=itemgetter("id"))
        reasons = {row["file_path"]: row["reason"] for row in dead_letters}
        retry_files = (
            file | {"old_reason": reasons[file["file_path"]]}
            for file in self.files
            if file["file_path"] in reasons
        )
        return judge(retry_files, ReferenceStore(self.rules).adopt(self.tables).known)

    def preview_rule_change(self):
        rules = ReferenceRules(self.tables, fuzzy_percent=90)
        overrides = {
            "default": {
                "date_formats": [
                    "%m/%d/%Y %H:%M",
                    *rules.profiles["default"]["date_formats"],
                ]
            },
            "QUORLEX": {"discharge_fields": {"recommendations": "postDischargeAdvice"}},
        }
        rules.profiles = {
            name: row | overrides.get(name, {}) for name, row in rules.profiles.items()
        }
        proposed = ReferenceStore(rules)
        proposed.load(self.files, ignored=["duplicate_document_id"])
        for attribute, table in {
            "claims": "claims",
            "labs": "lab_results",
            "medications": "medications",
        }.items():
            old, new = getattr(self.first_load, attribute), getattr(proposed, attribute)
            columns = WAREHOUSE_SCHEMAS[table].names
            for key, row in (old | new).items():
                if key not in old or key not in new:
                    yield row | {
                        "outcome": "added" if key in new else "removed",
                        "changed_columns": "",
                    }
                elif changed := [
                    name for name in columns if old[key].get(name) != row.get(name)
                ]:
                    yield row | {
                        "outcome": "changed",
                        "changed_columns": ",".join(sorted(changed)),
                    }

    def backfill_from_raw_json(self):
        claims = sorted(
            self.tables["stored_claims"], key=itemgetter("processed_at", "id")
        )
        files = (
            {"file_path": claim["file_gcs_path"], "raw_text": claim["raw_json"]}
            for claim in claims
        )
        store = self._loaded([documents.parse_file(file, self.rules) for file in files])
        reprocessed_paths = {
            file["file_path"] for file in store.outcomes if file["kept"]
        }
        for record_type, table in {
            "lab_result": "labs",
            "medication": "medications",
        }.items():
            old = {row["id"]: row for row in self.tables[f"stored_{table}"]}
            new = getattr(store, table)
            for key, row in (old | new).items():
                if key in new:
                    outcome = "updated" if key in old else "inserted"
                else:
                    outcome = (
                        "removed"
                        if row["file_gcs_path"] in reprocessed_paths
                        else "kept"
                    )
                old_class = old.get(key, {}).get("test_analytics")
                yield defaultdict(
                    type(None),
                    row,
                    record_type=record_type,
                    outcome=outcome,
                    old_class=old_class,
                )

    def export_tokenised_records(self):
        def tokenise(row, record_type):
            identifiers = {"claim": row["claim_no"], "patient": row.get("uhid")}
            tokens = {
                f"{name}_token": hmac.new(
                    b"trial-secret", f"{name}:{identifier}".encode(), "sha256"
                ).hexdigest()
                for name, identifier in identifiers.items()
                if identifier
            }
            return defaultdict(type(None), row | tokens, record_type=record_type)

        claims = sorted(
            self.tables["stored_claims"], key=itemgetter("id"), reverse=True
        )
        by_document = {claim["document_id"]: claim for claim in claims} | {None: {}}
        yield from (tokenise(claim, "claim") for claim in claims)
        for record_type, table in {
            "lab_result": "stored_labs",
            "medication": "stored_medications",
        }.items():
            yield from (
                tokenise(by_document.get(row["document_id"], {}) | row, record_type)
                for row in self.tables[table]
            )

    def source_field_census(self):
        for source, files in groups(self.usable, itemgetter("source_folder")).items():
            fields = (
                (field, file)
                for file in files
                for name, value in json.loads(file["file_text"]).items()
                for field in documents.iter_typed_paths(value, name)
            )
            for (path, json_type), occurrences in groups(fields, itemgetter(0)).items():
                landing_times = {
                    file["file_path"]: file["landed_at"] for _, file in occurrences
                }
                counts = {
                    "occurrences": len(occurrences),
                    "files": len(landing_times),
                    "source_files": len(files),
                }
                time_range = {
                    "first_landed_at": min(landing_times.values()),
                    "last_landed_at": max(landing_times.values()),
                }
                yield {
                    "source_folder": source,
                    "json_path": path,
                    "json_type": json_type,
                } | counts | time_range

    def scan_dedup_state(self):
        return [
            {"reason": reason}
            for reason, _ in ReferenceStore(self.rules).adopt(self.tables).known
        ]

    def stream_dedup_files(self):
        for copies in groups(
            sorted(self.usable, key=itemgetter("landed_at")), itemgetter("content_hash")
        ).values():
            first, last = copies[0], copies[-1]
            time_range = {
                "first_landed_at": first["landed_at"],
                "last_landed_at": last["landed_at"],
            }
            yield first | time_range | {
                "first_path": first["file_path"],
                "copies": len(copies),
            }

    def stream_error_rate_alerts(self):
        for window, files in groups(
            self.files, lambda file: file["landed_at"].timestamp() // 600
        ).items():
            failed_count = sum(bool(file["reason"]) for file in files)
            yield {
                "window_start": datetime.fromtimestamp(window * 600, timezone.utc),
                "files_received": len(files),
                "files_failed": failed_count,
                "error_rate": failed_count / len(files),
                "alert": failed_count * 100 > len(files),
            }

    def stream_unmapped_ratio(self):
        by_source_day = groups(
            self.distinct_lines,
            lambda line: (line["source_system"], line["extracted_at"].date()),
        )
        for (source, day), lines in by_source_day.items():
            method_counts = Counter(line["normalization_method"] for line in lines)
            yield {
                "source_system": source,
                "extracted_date": day,
                "lab_lines": len(lines),
                "fuzzy_lines": method_counts["fuzzy"],
                "unmapped_lines": method_counts["unmapped"],
                "nameless_lines": method_counts["empty"],
                "unmapped_ratio": method_counts["unmapped"] / len(lines),
            }
