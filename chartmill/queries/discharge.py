"""Jobs that standardise discharge summary fields, one field per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.demographics import normalize_age, normalize_gender
from chartmill.functions.text import join_notes
from chartmill.operators import medicines
from chartmill.operators.discharge import standardise_stay_dates
from chartmill.queries.inputs import read_repartitioned
from chartmill.rules import RuleSet
from chartmill.sources.tables import read_table


def standardise_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each summary's raw age into fractional years, months and days."""
    return (
        _read_discharge_summaries(spark, data_dir)
        .withColumn("age", normalize_age("age"))
        .select("section_id", "age.*")
    )


def standardise_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each summary's raw gender to male, female, other or null."""
    return read_table(spark, data_dir, "discharge_sections").select(
        "section_id",
        F.col("gender").alias("gender_original"),
        normalize_gender("gender").alias("gender"),
    )


STANDARDISE_GENDERS_SQL = r"""
WITH printed AS (
    SELECT section_id, gender, lower(regexp_replace(gender, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS word
    FROM discharge_sections
)
SELECT section_id, gender AS gender_original,
       CASE WHEN word IN ('m', 'male', 'man') THEN 'male'
            WHEN word IN ('f', 'female', 'woman') THEN 'female'
            WHEN word IN ('o', 'other') THEN 'other' END AS gender
FROM printed
"""


def standardise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each summary's admission and discharge dates using its source's date formats."""
    parsed_df = standardise_stay_dates(
        _read_discharge_summaries(spark, data_dir),
        RuleSet.from_folder(spark, data_dir).profiles,
    )
    return parsed_df.select("section_id", "admission_date", "discharge_date")


def flatten_text_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each summary's treatment and hospital course arrays into plain text columns."""
    text_columns = (
        join_notes(name).alias(f"{name}_text") for name in ("treatments", "course")
    )
    return read_table(spark, data_dir, "discharge_sections").select(
        "section_id", *text_columns
    )


FLATTEN_TEXT_LISTS_SQL = """
SELECT section_id,
       array_to_string([note FOR note IN treatments IF note <> ''], '; ') AS treatments_text,
       array_to_string([note FOR note IN course IF note <> ''], '; ') AS course_text
FROM discharge_sections
"""


def clean_medicine_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's medicines with their lookup keys, excluding placeholder values."""
    cleaned_df = medicines.clean_medicine_names(
        medicines.explode_medications(_read_discharge_summaries(spark, data_dir))
    )
    return cleaned_df.select(
        "section_id", "med_idx", "medication_medicine", "medicine_key"
    )


def map_medicines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each medicine to its generic name and report the match method, excluding placeholder values."""
    medications_df = medicines.explode_medications(
        _read_discharge_summaries(spark, data_dir)
    )
    return medicines.map_medicines(
        medications_df, RuleSet.from_folder(spark, data_dir)
    ).select(
        "section_id",
        "med_idx",
        "medication_medicine",
        "medicine",
        "match_method",
        "dose",
        "frequency",
        "medicine_type",
    )


def _read_discharge_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "discharge_sections")


# CTEs that map each listed medicine to its generic name. The final CTE is ``mapped``.
MAPPED_MEDICINES_CTE = r"""
brands AS (
    SELECT trim(regexp_replace(lower(spelling), '[^a-z0-9]+', ' ', 'g')) AS brand, min(ordinal) AS place,
           arg_max(target_name, ordinal) AS generic
    FROM term_aliases WHERE kind = 'medicine' GROUP BY brand HAVING brand != ''
), printed AS (
    SELECT *, regexp_replace(line.medicine, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
           regexp_replace(lower(name), '^(tab|inj|cap|syp|syrup|powder|sachet|amp)\.?[\pZ\t-\r\x85]+', '') AS formless,
           trim(regexp_replace(formless, '[^a-z0-9]+', ' ', 'g')) AS name_key
    FROM (
        SELECT section_id, document_id, source_system, claim_no, unnest(medications) AS line,
               generate_subscripts(medications, 1) - 1 AS med_idx
        FROM discharge_sections
    )
), mapped AS (
    SELECT section_id, document_id, source_system, claim_no, med_idx, name AS medication_medicine,
           coalesce(generic, name) AS medicine, line.dose, line.frequency, line.medicine_type,
           CASE WHEN brand = name_key THEN 'alias' WHEN brand != name_key THEN 'contains' ELSE 'passthrough' END
               AS match_method
    FROM printed LEFT JOIN brands ON contains(name_key, brand)
    WHERE regexp_replace(lower(name), '[./ ]', '', 'g') NOT IN ('na', 'nil', 'none')
      AND name_key NOT IN ('', 'na', 'nil', 'none', 'if')
    QUALIFY row_number() OVER (PARTITION BY section_id, med_idx ORDER BY brand != name_key, place) = 1
)"""

MAP_MEDICINES_SQL = f"""
WITH {MAPPED_MEDICINES_CTE}
SELECT section_id, med_idx::INTEGER AS med_idx, medication_medicine, medicine, match_method, dose, frequency,
       medicine_type
FROM mapped
"""
