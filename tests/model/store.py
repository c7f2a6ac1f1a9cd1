"""In-memory reference warehouse that loads files sequentially into dictionaries."""

from collections import Counter, defaultdict

from tests.model import documents
from tests.model.values import digest

FLAGGED_CLASSES = ("Outlier", "Above Range", "Below Range", "Invalid")


def sort_by_path(files):
    return sorted(files, key=lambda file: file["file_path"].split("/"))


def judge(files, known, ignored=(), per_document=False):
    """Yield each file with its disposition, adding the dedup keys of processed files to the ``known`` set."""
    for file in files:
        file_keys = {
            "duplicate_file_content": file["content_hash"],
            "duplicate_document_id": file["document_id"],
        }
        file_keys = [
            key for key in file_keys.items() if key[1] and key[0] not in ignored
        ]
        reason = file["reason"] or next(
            (key_type for key_type, value in file_keys if (key_type, value) in known),
            None,
        )
        accepted_sections = []
        for section in [] if reason else file["sections"]:
            key = (
                "duplicate_section",
                (*section["identity"], file["document_id"] if per_document else None),
            )
            if key not in known or key[0] in ignored:
                accepted_sections.append(section)
                known.update([key, *file_keys])
        yield file | {
            "disposition": (
                "failed"
                if file["reason"]
                else "processed" if accepted_sections else "duplicate"
            ),
            "reason": reason,
            "kept": accepted_sections,
            "sections_kept": len(accepted_sections),
            "sections_dropped": (
                0 if reason else len(file["sections"]) - len(accepted_sections)
            ),
        }


def count_outcomes(outcomes):
    counts = Counter(file["disposition"] for file in outcomes)
    return {"files_received": len(outcomes)} | {
        f"files_{name}": counts[name] for name in ("processed", "failed", "duplicate")
    }


class ReferenceStore:
    def __init__(self, rules):
        self.rules = rules
        self.known = set()
        self.dead_letters = []
        self.outcomes = []
        self.run_id = 0
        self.claims = {}
        self.labs = {}
        self.medications = {}

    def adopt(self, tables):
        self.claims, self.labs, self.medications = (
            {row["id"]: dict(row) for row in tables[name]}
            for name in ("stored_claims", "stored_labs", "stored_medications")
        )
        self.dead_letters = list(tables["stored_dead_letters"])
        self.run_id = max((run["id"] for run in tables["stored_runs"]), default=0)
        for claim in self.claims.values():
            if claim["document_id"]:
                self.known.add(("duplicate_document_id", claim["document_id"]))
            parsed = documents.parse_file(
                {"file_path": "", "raw_text": claim["raw_json"]}, self.rules
            )
            if not parsed["reason"]:
                self.known.add(("duplicate_file_content", parsed["content_hash"]))
                self.known.update(
                    ("duplicate_section", (*section["identity"], None))
                    for section in parsed["sections"]
                )
        return self

    def load(self, files, ignored=()):
        """Load parsed files in the given order and return the run's counters and the resulting warehouse totals."""
        self.run_id += 1
        outcomes = [
            file | {"run_no": self.run_id} for file in judge(files, self.known, ignored)
        ]
        self.outcomes += outcomes
        logged_keys = {(row["file_path"], row["reason"]) for row in self.dead_letters}
        for file in outcomes:
            reason = "duplicate_section" if file["sections_dropped"] else file["reason"]
            if reason and (file["file_path"], reason) not in logged_keys:
                self.dead_letters.append(
                    file
                    | {
                        "reason": reason,
                        "snippet": file["reason"] and file["file_text"][:500],
                    }
                )
            for section in file["kept"]:
                self._add_section(file, section)
        key_counts = Counter(key_type for key_type, _ in self.known)
        return count_outcomes(outcomes) | {
            "run_id": self.run_id,
            "run_no": self.run_id,
            "records_flagged": sum(
                row["test_analytics"] in FLAGGED_CLASSES for row in self.labs.values()
            ),
            "claims": len(self.claims),
            "lab_rows": len(self.labs),
            "medications": len(self.medications),
            "wide_rows": len(self.claims),
            "dead_letter_rows": len(self.dead_letters),
            "file_hashes": key_counts["duplicate_file_content"],
            "section_hashes": key_counts["duplicate_section"],
        }

    def with_row_counts(self, rows, path_column="file_path"):
        tables = {
            "claims": self.claims.values(),
            "lab_rows": self.labs.values(),
            "flagged": [
                row
                for row in self.labs.values()
                if row["test_analytics"] != "Within Range"
            ],
            "medications": self.medications.values(),
        }
        counts = {
            name: Counter(row["file_gcs_path"] for row in table)
            for name, table in tables.items()
        }
        counts["dead_letter_rows"] = Counter(
            row["file_path"] for row in self.dead_letters
        )
        return [
            row | {name: by_path[row[path_column]] for name, by_path in counts.items()}
            for row in rows
        ]

    def _add_section(self, file, section):
        lineage = {name: file[name] for name in documents.LINEAGE_FIELDS} | {
            "file_gcs_path": file["file_path"]
        }
        claim_id = digest("claim", file["document_id"])
        claim = self.claims.setdefault(claim_id, defaultdict(type(None)))
        claim.update(
            lineage, id=claim_id, record_type="claim", raw_json=file["file_text"]
        )
        claim.update(
            item
            for item in documents.extract_details(section, self.rules).items()
            if item[1] is not None
        )
        for line in documents.lab_lines(section, self.rules):
            for row in self.rules.results(line | lineage):
                source_order = (
                    file["file_path"].split("/"),
                    row["section_idx"],
                    row["item_idx"],
                    row["pair_idx"],
                )
                self.labs[row["id"]] = row | {
                    "record_type": "lab_result",
                    "source_order": source_order,
                }
        for row in self.rules.medications(
            file["document_id"], documents.extract_medications(section)
        ):
            derived_fields = {
                f"medication_{name}": row[name] for name in ("dose", "frequency")
            }
            derived_fields |= {
                "medication_name": row["medicine"],
                "record_type": "medication",
            }
            self.medications[row["id"]] = row | lineage | derived_fields
