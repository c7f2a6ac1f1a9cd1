"""Reference implementation that applies the rule tables to individual lab and medication lines."""

from fractions import Fraction
from functools import cache
from operator import itemgetter

from tests.model.values import (
    digest,
    first_non_null,
    normalise_key,
    medicine_key,
    parse_pairs,
    parse_range,
    parse_result,
    strip,
    token_set_similarity,
)


class ReferenceRules:
    def __init__(self, tables, fuzzy_percent=82):
        self.fuzzy_percent = fuzzy_percent
        by_ordinal = itemgetter("ordinal")
        self.profiles = {row["source_system"]: row for row in tables["source_profiles"]}
        self.tests = {
            row["test_name"]: row
            for row in sorted(tables["test_catalogue"], key=by_ordinal)
        }
        self.conversions = sorted(tables["unit_conversions"], key=by_ordinal)
        self.aliases = {"test": [], "unit": [], "medicine": []}
        for row in sorted(tables["term_aliases"], key=by_ordinal):
            alias = (
                row["spelling"]
                if row["kind"] == "unit"
                else normalise_key(row["spelling"])
            )
            self.aliases.setdefault(row["kind"], []).append((alias, row["target_name"]))
        self.exact, self.fuzzy = cache(self.exact), cache(self.fuzzy)

    def profile_name(self, source):
        return strip(source) if strip(source) in self.profiles else "default"

    def setting(self, profile, group, name=None):
        profile_row = self.profiles[profile]
        values = [
            row[group]
            for row in (
                profile_row,
                self.profiles.get(profile_row["parent_profile"]),
                self.profiles["default"],
            )
            if row
        ]
        return first_non_null(
            *(value[name] if name and value else value for value in values)
        )

    def exact(self, key):
        matches = [(None, "empty")] if not key else []
        matches += [
            (target, "alias")
            for alias, target in reversed(self.aliases["test"])
            if alias == key
        ]
        matches += [
            (name, "canonical") for name in self.tests if normalise_key(name) == key
        ]
        test, method = matches[0] if matches else (None, None)
        return {
            "name_key": key,
            "test_name_canonical": test,
            "normalization_method": method,
        }

    def fuzzy(self, key):
        exact_match = self.exact(key)
        if exact_match["normalization_method"]:
            return exact_match | {"normalization_confidence": float(bool(key))}
        candidates = [
            *self.tests,
            *sorted({target for _, target in self.aliases["test"]} - set(self.tests)),
        ]
        score, test = max(
            (
                (token_set_similarity(key, normalise_key(name)), name)
                for name in candidates
            ),
            key=itemgetter(0),
        )
        test, method = (
            (test, "fuzzy")
            if score >= Fraction(self.fuzzy_percent, 100)
            else ("UNMAPPED", "unmapped")
        )
        fuzzy_match = {"test_name_canonical": test, "normalization_method": method}
        return (
            exact_match
            | fuzzy_match
            | {"normalization_confidence": float(round(score, 4))}
        )

    def unit(self, raw_unit):
        text = strip(raw_unit) or None
        targets = [
            target
            for alias, target in self.aliases["unit"]
            if text and alias == text.lower()
        ]
        return {
            "source_unit": (targets[-1] or None) if targets else text,
            "by_alias": bool(targets),
        }

    def interpret(self, line):
        """Standardise and classify one lab line without splitting composite results."""
        row = (
            line
            | self.fuzzy(normalise_key(line["test_name"]))
            | self.unit(line["raw_unit"])
        )
        row |= parse_result(line["raw_result"]) | parse_range(line["raw_range"])
        test = self.tests.get(row["test_name_canonical"], {})
        row["value_type"] = test.get("value_type") or "numeric"
        row["target_unit"] = test.get("canonical_unit") or row["source_unit"]
        conversion = self._convert(
            row["result_value"], row["source_unit"], row["target_unit"]
        )
        row["conversion"], row["result_value"], row["unit_canonical"] = conversion
        return row | {"test_analytics": self._classify(row, test)}

    def results(self, line):
        """Yield the lab fact rows for one line, splitting composite results."""
        for part in split(line):
            row = self.interpret(part)
            natural_key = itemgetter(
                "test_name_canonical", "test_name", "page_no", "raw_result"
            )(row)
            yield row | {
                "id": digest(row["document_id"], "lab", *natural_key),
                "test_name_original": row["test_name"],
                "result_text_original": first_non_null(
                    row["parent_result"], row["raw_result"]
                ),
                "unit_original": row["raw_unit"],
                "range_text_original": row["raw_range"],
                "normalization_method": row["normalization_method"]
                + "+split" * row["is_split"],
            }

    def medications(self, document_id, lines):
        """Yield a medication row for each line that names a medicine."""
        for idx, line in enumerate(lines or []):
            if key := medicine_key((line or {}).get("medicine")):
                original_name = strip(line["medicine"])
                brand_to_generic = dict(self.aliases["medicine"])
                matches = [
                    (generic, "alias")
                    for brand, generic in brand_to_generic.items()
                    if brand == key
                ]
                matches += [
                    (generic, "contains")
                    for brand, generic in brand_to_generic.items()
                    if brand and brand in key
                ]
                generic, method = (
                    matches[0] if matches else (original_name, "passthrough")
                )
                yield line | {
                    "id": digest(document_id, "med", idx, original_name),
                    "med_idx": idx,
                    "medicine_key": key,
                    "medication_medicine": original_name,
                    "medicine": generic,
                    "match_method": method,
                }

    def _convert(self, value, source, target):
        if value is None:
            return "no_value", None, source or target
        if source in (None, target):
            return "not_needed", value, target
        matching_rules = [
            r
            for r in self.conversions
            if r["to_unit"] == target
            and normalise_key(r["from_unit"]) == normalise_key(source)
        ]
        if not matching_rules:
            return "no_rule", value, source
        return (
            "converted",
            value
            * min(matching_rules, key=lambda rule: rule["from_unit"] != source)[
                "factor"
            ],
            target,
        )

    @staticmethod
    def _classify(row, test):
        if row["value_type"] == "qualitative":
            return (
                "Invalid"
                if row["parse_status"] in ("missing", "non_numeric")
                else "Within Range"
            )
        is_ambiguous = (
            row["value_type"] == "numeric"
            and row["contradictory"]
            and row["number_count"] > 2
        )
        if (
            is_ambiguous
            or row["result_value"] is None
            or row["test_name_canonical"] in (None, "UNMAPPED")
        ):
            return "Invalid"
        return classify_by_bounds(row, test)


def classify_by_bounds(row, test):
    value = row["result_value"]
    infinity = float("inf")
    low = first_non_null(test.get("low"), row["range_low"], -infinity)
    high = first_non_null(test.get("high"), row["range_high"], infinity)
    outlier_low = first_non_null(test.get("outlier_low"), -infinity)
    outlier_high = first_non_null(test.get("outlier_high"), infinity)
    is_plausible = outlier_low <= value <= outlier_high
    classes = {
        "Outlier": not is_plausible,
        "Below Range": value < low,
        "Above Range": value > high,
        "Within Range": True,
    }
    return next(name for name, applies in classes.items() if applies)


def split(line):
    line = line | {"parent_result": line["raw_result"]}
    pairs = parse_pairs(f"{line['test_name'] or ''} {line['raw_result'] or ''}")
    if len(pairs) < 2:
        return [line | {"pair_idx": 0, "is_split": False}]
    if len(parse_pairs(line["raw_result"])) >= 2:
        pairs = parse_pairs(line["raw_result"])
    return [
        line
        | {
            "pair_idx": idx,
            "is_split": True,
            "test_name": strip(name),
            "raw_result": number,
        }
        for idx, (name, number) in enumerate(pairs)
    ]
