"""Claim search and lineage reports that trace rows back to their source documents."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.cluster.scratch import stage
from chartmill.cluster.skew import skew_join, with_group_aggregates
from chartmill.functions.text import ascii_lower, is_null_or_empty
from chartmill.operators.classification import OUTLIER, WITHIN_RANGE
from chartmill.operators.wide import first_result_per_test
from chartmill.rules import RuleSet

_INSPECTED_LAB_COLUMNS = (
    "test_name_original",
    "test_name_canonical",
    "result_value",
    "result_text",
    "unit_original",
    "unit_canonical",
    "range_text",
    "test_analytics",
    "normalization_method",
)
_INSPECTED_MEDICATION_COLUMNS = ("medication_medicine", "medicine", "dose", "frequency")

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def search_claims(claims: DataFrame, text: str) -> DataFrame:
    """Return claims whose claim number or document id contains ``text``, ordered by claim number.

    An empty ``text`` matches all claims. Matching ignores ASCII case and supports the LIKE wildcards ``_`` (any
    character) and ``%`` (any sequence of characters). There is no escape character.
    """
    pattern = ascii_lower(F.lit("%" + text.replace("\\", "\\\\") + "%"))
    is_match = F.like(ascii_lower("claim_no"), pattern) | F.like(
        ascii_lower("document_id"), pattern
    )
    return (
        (claims.filter(is_match) if text else claims)
        .select(
            "id",
            "document_id",
            "claim_no",
            "source_system",
            "hospital_name",
            "diagnosis",
            "file_gcs_path",
        )
        .orderBy(
            "claim_no", "id"
        )  # Sorting by id too avoids skew when many claims share a placeholder number.
    )


def find_first_complete_document(
    claims: DataFrame, labs: DataFrame, medications: DataFrame
) -> str | None:
    """Return the smallest document id that has a claim, lab results and medications, as a sample to inspect."""
    tables = (claims, labs, medications)
    table_flags = _union_by_name(
        [
            df.select("document_id", F.lit(1 << i).alias("table"))
            for i, df in enumerate(tables)
        ]
    )
    table_counts = table_flags.groupBy("document_id").agg(
        F.bit_count(F.bit_or("table")).alias("tables")
    )
    return (
        table_counts.filter(F.col("tables") == len(tables))
        .agg(F.min("document_id"))
        .first()[0]
    )


def inspect_document(
    claims: DataFrame,
    labs: DataFrame,
    medications: DataFrame,
    rules: RuleSet,
    document_id: str | None,
) -> DataFrame:
    """Return a document's raw JSON, lab results and medications, one row per record.

    The id filter is pushed down to every scan. ``in_wide_row`` marks the results that appear in the wide table.
    """
    doc_claim, doc_labs, doc_medications = (
        df.filter(F.col("document_id") == F.lit(document_id))
        for df in (claims, labs, medications)
    )
    wide_result_ids = first_result_per_test(doc_labs, rules.test_names).select(
        "id", F.lit(True).alias("shown")
    )
    records = _union_by_name(
        [
            doc_claim.select(
                _record_type_column("claim"), "id", "document_id", "raw_json"
            ),
            doc_labs.join(wide_result_ids, "id", "left").select(
                _record_type_column("lab_result"),
                "id",
                "document_id",
                *_INSPECTED_LAB_COLUMNS,
                "shown",
            ),
            doc_medications.select(
                _record_type_column("medication"),
                "id",
                "document_id",
                *_INSPECTED_MEDICATION_COLUMNS,
            ),
        ]
    )
    return records.withColumn("in_wide_row", F.isnotnull("shown")).drop("shown")


def lineage_audit(
    claims: DataFrame, labs: DataFrame, medications: DataFrame
) -> DataFrame:
    """Return one row per lineage ``problem`` that prevents tracing a stored row to its document or claim."""

    def select_problems(df: DataFrame, problem: Column) -> DataFrame:
        return df.select("record_type", "id", problem.alias("problem"), "file_gcs_path")

    facts = _union_by_name(
        [
            df.select(_record_type_column(kind), "id", "document_id", "file_gcs_path")
            for kind, df in (("lab_result", labs), ("medication", medications))
        ]
    )
    document_ids = claims.select("document_id").distinct()
    orphans = skew_join(
        facts.filter(F.col("document_id") != ""),
        document_ids,
        ["document_id"],
        ["id"],
        "left_anti",
    )
    missing_ids = F.array(
        *(
            F.when(is_null_or_empty(name), f"no_{name}")
            for name in ("document_id", "trace_id", "correlation_id")
        )
    )
    return _union_by_name(
        [
            select_problems(
                claims.withColumn("record_type", F.lit("claim")), F.explode(missing_ids)
            ).filter(F.isnotnull("problem")),
            select_problems(
                facts.filter(is_null_or_empty("document_id")), F.lit("no_document_id")
            ),
            select_problems(orphans, F.lit("no_claim")),
        ]
    )


def claim_review_summary(
    claims: DataFrame, labs: DataFrame, medications: DataFrame
) -> DataFrame:
    """Summarise the documents, flagged and outlier results, and medications for each claim number.

    Facts join to claim numbers on document id and are pre-aggregated per document. Only test names are collected
    into arrays, so array sizes are bounded by the test catalogue.
    """
    is_outlier = F.col("test_analytics") == OUTLIER
    lab_stats = labs.groupBy("document_id").agg(
        F.count("*").alias("lab_rows"),
        F.count_if(F.col("test_analytics") != WITHIN_RANGE).alias("flagged"),
        F.count_if(is_outlier).alias("outliers"),
        F.collect_set(F.when(is_outlier, F.col("test_name_canonical"))).alias(
            "outlier_tests"
        ),
    )
    medicine_counts = stage(
        medications.groupBy("document_id", "medicine").count(), "uses"
    ).frame
    medication_stats = medicine_counts.groupBy("document_id").agg(
        F.sum("count").alias("medications"), F.count("*").alias("variety")
    )
    documents = (
        claims.filter(F.col("claim_no") != "")
        .select("claim_no", "document_id")
        .distinct()
    )
    document_stats = lab_stats.join(medication_stats, "document_id", "full")
    claim_documents = stage(
        skew_join(documents, document_stats, ["document_id"], ["claim_no"], "left"),
        "documents",
    ).frame

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    outlier_tests = claim_documents.select(
        "claim_no", F.explode("outlier_tests").alias("test")
    )
    return (
        _union_by_name(
            [
                claim_documents,
                outlier_tests,
                _get_additional_medicines(
                    claim_documents, medicine_counts.drop("count")
                ),
            ]
        )
        .groupBy("claim_no")
        .agg(
            F.count("document_id").alias("documents"),
            *map(sum_or_zero, ("lab_rows", "flagged", "outliers")),
            F.array_join(F.sort_array(F.collect_set("test")), "; ").alias(
                "outlier_tests"
            ),
            sum_or_zero("medications"),
            (F.coalesce(F.max("variety"), F.lit(0)) + F.count("medicine")).alias(
                "distinct_medicines"
            ),
        )
    )


def _get_additional_medicines(claim_documents: DataFrame, uses: DataFrame) -> DataFrame:
    """Return each claim number's distinct medicines that are not in its main document.

    The main document has the most distinct medicines (``variety``), and those are already counted. Leaving it out
    of the inner join avoids row explosion when one document is linked to many claim numbers.
    """
    main_document_agg = (F.max, F.struct("variety", "document_id"))
    other_documents = (
        with_group_aggregates(
            claim_documents.filter(F.col("variety") > 0),
            ["claim_no"],
            ["document_id"],
            main=main_document_agg,
        )
        .select(
            "claim_no", "document_id", F.col("main.document_id").alias("main_document")
        )
        .filter(F.col("document_id") != F.col("main_document"))
    )
    other_medicines = skew_join(
        stage(other_documents, "other-documents").frame,
        uses,
        ["document_id"],
        ["claim_no"],
    )
    candidates = stage(
        other_medicines.selectExpr(
            "claim_no", "main_document AS document_id", "medicine"
        ).distinct(),
        "medicines",
    )
    additional_medicines = skew_join(
        candidates.frame, uses, ["document_id", "medicine"], ["claim_no"], "left_anti"
    )
    return additional_medicines.select("claim_no", "medicine")


def _record_type_column(kind: str) -> Column:
    return F.lit(kind).alias("record_type")
