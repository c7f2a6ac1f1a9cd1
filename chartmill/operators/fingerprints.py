"""Deduplication keys and fingerprints for files, documents and sections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.documents import usable
from chartmill.operators.sections import printed_sections
from chartmill.rules import RuleSet, SourceProfiles

# Deduplication rule codes in evaluation order, and the reason reported for each.
BY_CONTENT, BY_DOCUMENT_ID, BY_SECTION = range(3)
DUPLICATE_REASONS = (
    "duplicate_file_content",
    "duplicate_document_id",
    "duplicate_section",
)

CONTEXT_FIELDS = ("classifier", "claim_no", "document_id")
BODY_FIELDS = ("diagnosis", "admission_date", "discharge_date")

IDENTITY_COLUMNS = (
    "file_path",
    "file_order",
    "reason",
    "content_hash",
    "document_id",
    "claim_no",
    "fingerprints",
)


@dataclass(frozen=True)
class DedupPolicy:
    """Configures the enabled deduplication rules and the fields that identify a section alongside its body.

    By default, sections with the same classifier, claim number and body are duplicates, even across documents.
    An empty ``section_fields`` selects all fields. ``BODY_FIELDS`` are accepted but have no effect, because the
    entire body is always hashed.
    """

    file_content: bool = True
    document_id: bool = True
    sections: bool = True
    section_fields: tuple[str, ...] = ("classifier", "claim_no")

    def __post_init__(self) -> None:
        unknown_fields = set(self.section_fields).difference(
            CONTEXT_FIELDS, BODY_FIELDS
        )
        if unknown_fields:
            raise ValueError(
                f"Unknown section key fields: {', '.join(sorted(unknown_fields))}"
            )

    @classmethod
    def from_rules(cls, rules: RuleSet) -> DedupPolicy:
        """Build a policy from the rule set's ``load_settings``, using defaults for unset options."""
        overrides = {
            name: value
            for name, value in rules.settings.get("duplicates", {}).items()
            if value is not None
        }
        return cls(
            **overrides
            | {
                "section_fields": tuple(
                    overrides.get("section_fields", cls.section_fields)
                )
            }
        )

    @property
    def rules(self) -> list[int]:
        """The codes of the enabled rules."""
        rule_flags = {
            BY_CONTENT: self.file_content,
            BY_DOCUMENT_ID: self.document_id,
            BY_SECTION: self.sections,
        }
        return [rule for rule, enabled in rule_flags.items() if enabled]

    def section_hash(self, fingerprint: Column) -> Column:
        """Return the deduplication hash for one element of a document's ``fingerprints`` array."""
        context_columns = [
            fingerprint[name] if name == "classifier" else F.col(name)
            for name in CONTEXT_FIELDS
            if name in self.section_fields or not self.section_fields
        ]
        return F.sha2(
            F.to_json(F.array(*context_columns, fingerprint["body_hash"])), 256
        )


STANDARD_POLICY = DedupPolicy()


def fingerprint_documents(
    documents: DataFrame, profiles: SourceProfiles, order: Column
) -> DataFrame:
    """Extend parsed documents so that they have all the ``IDENTITY_COLUMNS`` needed for deduplication.

    ``file_order`` is set to ``order``, which must be unique. ``fingerprints`` holds each section's index, classifier
    and the hash of its body from ``printed_sections``. Unknown JSON fields affect the hash; field order does not.
    """
    fingerprints = F.expr(
        "transform(printed_sections, s -> "
        "struct(s.section_idx AS section_idx, s.classifier AS classifier, sha2(s.body, 256) AS body_hash))"
    )
    with_sections = documents.withColumn("printed_sections", printed_sections(profiles))
    return with_sections.withColumns(
        {"file_order": order, "fingerprints": fingerprints}
    )


def hash_sections(
    documents: DataFrame, policy: DedupPolicy = STANDARD_POLICY
) -> DataFrame:
    """Explode ``fingerprints`` into one row per section, with ``section_idx``, ``classifier`` and ``section_hash``."""
    return documents.withColumn("_section", F.explode("fingerprints")).select(
        *(name for name in documents.columns if name != "fingerprints"),
        "_section.section_idx",
        "_section.classifier",
        policy.section_hash(F.col("_section")).alias("section_hash"),
    )


def dedup_keys(
    documents: DataFrame, policy: DedupPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each usable file's deduplication keys under the policy: content hash, document id and section hashes.

    Columns: ``file_order``, ``section_count``, ``key``, ``rule`` and ``section_idx`` (-1 for file-level keys).
    """

    def build_key(key: Column, rule: int, section_idx: Column) -> Column:
        return F.struct(
            key.alias("key"),
            F.lit(rule).alias("rule"),
            section_idx.alias("section_idx"),
        )

    file_keys = F.array(
        build_key(F.col("content_hash"), BY_CONTENT, F.lit(-1)),
        build_key(F.col("document_id"), BY_DOCUMENT_ID, F.lit(-1)),
    )
    section_keys = F.transform(
        "fingerprints",
        lambda fp: build_key(policy.section_hash(fp), BY_SECTION, fp["section_idx"]),
    )
    return (
        usable(documents)
        .select(
            "file_order",
            F.size("fingerprints").alias("section_count"),
            F.inline(F.concat(file_keys, section_keys)),
        )
        .filter((F.col("key") != "") & F.col("rule").isin(policy.rules))
    )
