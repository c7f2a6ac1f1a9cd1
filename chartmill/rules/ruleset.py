"""Load the rule tables, enforce size limits and build lookups with one row per key."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.storage import HadoopPath
from chartmill.functions.text import normalize_match_key
from chartmill.rules.profiles import SETTING_GROUPS, SourceProfiles

MAX_RULE_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 * 2**20
# The brand-matching automaton uses about 50 bytes per character in every task.
MAX_BRAND_CHARACTERS = 1_000_000
FUZZY_THRESHOLD = 0.82
LOAD_SETTINGS = "load_settings"

RULE_SCHEMAS = {
    "source_profiles": "source_system string, parent_profile string, "
    + "".join(
        f"{group} struct<{': string, '.join(names)}: string>, "
        for group, names in SETTING_GROUPS.items()
    )
    + "date_formats array<string>",
    "test_catalogue": "test_name string, ordinal bigint, value_type string, canonical_unit string, "
    "low double, high double, outlier_low double, outlier_high double",
    "term_aliases": "ordinal bigint, kind string, spelling string, target_name string",
    "unit_conversions": "ordinal bigint, from_unit string, to_unit string, factor double",
    LOAD_SETTINGS: "fuzzy_threshold double, duplicates struct<"
    "file_content: boolean, document_id: boolean, sections: boolean, section_fields: array<string>>",
}
BOUND_COLUMNS = ("low", "high", "outlier_low", "outlier_high")
_LOAD_LOOKUPS = (
    "name_lookup",
    "fuzzy_candidates",
    "catalogue_lookup",
    "unit_lookup",
    "exact_factor_lookup",
    "loose_factor_lookup",
    "few_brands",
)


def rule_key(text: str) -> str:
    """Normalise a rule's text on the driver, mirroring :func:`chartmill.functions.text.normalize_match_key`."""
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


class RuleSet:
    """A consistent snapshot of the rules. Each table is loaded lazily, and only once.

    Lookups are broadcast up to ``MAX_BROADCAST_BYTES`` and use a regular join above that. The alias table has no size
    limit. The other tables become columns and literals in query plans, so they are limited to ``MAX_RULE_ROWS`` rows.
    """

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self.table = read_table

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> RuleSet:
        """Read rules from ``<folder>/<table>.<file_format>``. Use ``json`` (JSON Lines) for rules stored as text."""

        def read_table(name: str) -> DataFrame | None:
            path = f"{folder}/{name}.{file_format}"
            if name == LOAD_SETTINGS and not HadoopPath(spark, path).exists():
                return None
            return (
                spark.read.schema(RULE_SCHEMAS[name])
                .option("mode", "FAILFAST")
                .load(path, format=file_format)
            )

        return cls(spark, read_table)

    @classmethod
    def from_tables(cls, **tables: DataFrame) -> RuleSet:
        """Build a rule set from DataFrames keyed by the names in ``RULE_SCHEMAS``. Unused tables may be omitted."""
        return cls(
            next(iter(tables.values())).sparkSession,
            {LOAD_SETTINGS: None, **tables}.__getitem__,
        )

    def rows(self, name: str) -> list[dict[str, Any]]:
        """Collect a rule table to the driver, raising ``ValueError`` if it has more than ``MAX_RULE_ROWS`` rows."""
        return _collect_with_size_limit(self.table(name), name)

    def prepare_lookups(self) -> None:
        """Preload the lookups that standardise results and medicines, so that loading can overlap with other work."""
        for lookup_name in _LOAD_LOOKUPS:
            getattr(self, lookup_name)

    @cached_property
    def settings(self) -> dict[str, Any]:
        """The non-null values from the optional single-row ``load_settings`` table."""
        rows = [] if self.table(LOAD_SETTINGS) is None else self.rows(LOAD_SETTINGS)
        if len(rows) > 1:
            raise ValueError(f"The rule table {LOAD_SETTINGS} has more than one row.")
        return {
            name: value
            for row in rows
            for name, value in row.items()
            if value is not None
        }

    @property
    def fuzzy_threshold(self) -> float:
        """The minimum similarity, from 0 to 1, required to map an unknown name to its closest test."""
        threshold = self.settings.get("fuzzy_threshold", FUZZY_THRESHOLD)
        if not 0 <= threshold <= 1:
            raise ValueError(
                f"The fuzzy threshold must be between 0 and 1, not {threshold}."
            )
        return threshold

    @cached_property
    def profiles(self) -> SourceProfiles:
        return SourceProfiles(self.rows("source_profiles"))

    @cached_property
    def tests(self) -> list[dict[str, Any]]:
        """The test catalogue rows, sorted by ordinal and test name."""
        return sorted(
            self.rows("test_catalogue"), key=itemgetter("ordinal", "test_name")
        )

    @property
    def test_names(self) -> list[str]:
        return [test["test_name"] for test in self.tests]

    @cached_property
    def fuzzy_candidates(self) -> list[str]:
        """Candidate names for fuzzy matching: catalogue tests first, then other alias targets alphabetically."""
        targets = _collect_with_size_limit(
            self._aliases("test").select("target_name").distinct(), "aliased tests"
        )
        return self.test_names + sorted(
            {row["target_name"] for row in targets}.difference(self.test_names)
        )

    @cached_property
    def name_lookup(self) -> DataFrame:
        """Canonical test names by match key.

        Aliases take precedence over the catalogue. On duplicate keys, the last alias or the first test is used.
        """
        matches_by_key = {
            rule_key(name): (name, "canonical") for name in reversed(self.test_names)
        } | {"": (None, "empty")}
        columns = ["name_key", "test_name_canonical", "normalization_method"]
        catalogue = self.spark.createDataFrame(
            _to_arrow_table(
                [(key, *match) for key, match in matches_by_key.items()], columns
            )
        )
        aliases = self._aliases("test").select(
            normalize_match_key("spelling"), "target_name", F.lit("alias"), "ordinal"
        )
        names = (
            aliases.toDF(*columns, "ordinal")
            .filter("name_key != ''")
            .unionByName(catalogue, True)
        )
        aggregations = (
            F.max_by(name, F.struct("ordinal")).alias(name) for name in columns[1:]
        )
        return self._alias_lookup(names, F.col("name_key"), *aggregations)

    @cached_property
    def catalogue_lookup(self) -> DataFrame:
        """Value type, unit and bounds by ``test_name_canonical``."""
        rows = map(
            itemgetter("test_name", "value_type", "canonical_unit", *BOUND_COLUMNS),
            self.tests,
        )
        return self._lookup(
            rows, ["test_name_canonical", "value_type", "canonical_unit"], BOUND_COLUMNS
        )

    @cached_property
    def unit_lookup(self) -> DataFrame:
        """Units by exact spelling; the last alias wins. An empty target means "no unit"."""
        aliased_unit = F.max_by("target_name", "ordinal").alias("aliased_unit")
        return self._alias_lookup(
            self._aliases("unit"),
            F.col("spelling").alias("unit_spelling"),
            aliased_unit,
        )

    @cached_property
    def exact_factor_lookup(self) -> DataFrame:
        """Conversion factors by exact source and target unit; the first rule wins."""
        return self._factors(str, ["exact_from", "exact_to"], "exact_factor")

    @cached_property
    def loose_factor_lookup(self) -> DataFrame:
        """Conversion factors by the match key of the source unit and the exact target unit; the first rule wins."""
        return self._factors(rule_key, ["loose_from", "loose_to"], "loose_factor")

    @cached_property
    def medicine_lookup(self) -> DataFrame:
        """``generic`` names by ``brand`` key. A duplicate brand keeps its first ``ordinal`` and its last target."""
        aggregations = F.max_by("target_name", "ordinal").alias("generic"), F.min(
            "ordinal"
        ).alias("ordinal")
        return self._alias_lookup(self._brands, F.col("brand"), *aggregations)

    @cached_property
    def few_brands(self) -> dict[str, str] | None:
        """:attr:`medicine_lookup` as a dict in rule order, or None if the aliases or brands exceed their size limits."""
        if self._alias_table is None:
            return None
        rows = (
            self._alias_table.filter(pc.field("kind") == "medicine")
            .sort_by("ordinal")
            .to_pylist()
        )
        brands = {
            key: row["target_name"]
            for row in rows
            if (key := rule_key(row["spelling"] or ""))
        }
        return brands if sum(map(len, brands)) <= MAX_BRAND_CHARACTERS else None

    @cached_property
    def brand_lengths(self) -> list[int]:
        return sorted(
            length
            for (length,) in self._brands.select(F.length("brand")).distinct().collect()
        )

    @property
    def _brands(self) -> DataFrame:
        return (
            self._aliases("medicine")
            .withColumn("brand", normalize_match_key("spelling"))
            .filter("brand != ''")
        )

    @cached_property
    def _alias_table(self) -> pa.Table | None:
        """All aliases as an Arrow table, or None if they are too large to broadcast."""
        aliases = self.table("term_aliases").limit(MAX_RULE_ROWS + 1).toArrow()
        return (
            aliases
            if aliases.num_rows <= MAX_RULE_ROWS
            and aliases.nbytes <= MAX_BROADCAST_BYTES
            else None
        )

    @cached_property
    def _few_aliases(self) -> DataFrame | None:
        return (
            None
            if self._alias_table is None
            else self.spark.createDataFrame(self._alias_table).coalesce(1)
        )

    @cached_property
    def _conversion_rows(self) -> list[dict[str, Any]]:
        return sorted(self.rows("unit_conversions"), key=itemgetter("ordinal"))

    def _aliases(self, kind: str) -> DataFrame:
        aliases = (
            self.table("term_aliases")
            if self._few_aliases is None
            else self._few_aliases
        )
        return aliases.filter(F.col("kind") == kind)

    def _alias_lookup(self, rows: DataFrame, key: Column, *values: Column) -> DataFrame:
        if self._few_aliases is None:
            return rows.groupBy(key).agg(*values)
        return F.broadcast(rows.coalesce(1).groupBy(key).agg(*values))

    def _factors(
        self,
        normalize_unit: Callable[[str], str],
        unit_columns: list[str],
        factor_column: str,
    ) -> DataFrame:
        factors: dict[tuple[str, str], float] = {}
        for rule in self._conversion_rows:
            factors.setdefault(
                (normalize_unit(rule["from_unit"]), rule["to_unit"]), rule["factor"]
            )
        return self._lookup(
            [(*units, factor) for units, factor in factors.items()],
            unit_columns,
            [factor_column],
        )

    def _lookup(
        self,
        rows: Iterable[tuple],
        string_columns: Sequence[str],
        numbers: Sequence[str],
    ) -> DataFrame:
        table = _to_arrow_table(rows, string_columns, numbers)
        lookup = self.spark.createDataFrame(table)
        return F.broadcast(lookup) if table.nbytes <= MAX_BROADCAST_BYTES else lookup


def _collect_with_size_limit(table: DataFrame, name: str) -> list[dict[str, Any]]:
    rows = table.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"The table of {name} has more than {MAX_RULE_ROWS} rows.")
    return [row.asDict(recursive=True) for row in rows]


def _to_arrow_table(
    rows: Iterable[tuple], string_columns: Sequence[str], numbers: Sequence[str] = ()
) -> pa.Table:
    schema = pa.schema(
        [(name, pa.string()) for name in string_columns]
        + [(name, pa.float64()) for name in numbers]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
