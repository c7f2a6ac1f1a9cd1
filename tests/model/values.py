"""Reference parsers and normalisers for individual raw values."""

import calendar
import hashlib
import re
from datetime import date, datetime
from fractions import Fraction

import regex

QUALITATIVE_VALUES = (
    "positive",
    "negative",
    "detected",
    "not detected",
    "nil",
    "absent",
    "present",
    "normal",
    "clear",
    "pale yellow",
    "n/a",
    "na",
)
MONTH_NUMBERS = {
    name.lower(): n
    for names in (calendar.month_abbr, calendar.month_name)
    for n, name in enumerate(names)
    if n
}
WHITESPACE_PATTERN = r"\p{White_Space}"


def strip(text):
    return text and regex.sub(
        rf"\A{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+\Z", "", text
    )


def normalise_key(text):
    chars = (
        char if char in "abcdefghijklmnopqrstuvwxyz0123456789" else " "
        for char in (text or "").lower()
    )
    return " ".join("".join(chars).split())


def digest(*parts):
    texts = [str(part) if part is not None else "" for part in parts]
    return hashlib.sha256("|".join(texts).encode()).hexdigest()


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def parse_result(raw_result):
    text = strip(raw_result)
    numbers = re.findall(
        r"-?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|-?[0-9]+\.[0-9]+|-?[0-9]+", text or ""
    )
    statuses = {
        "missing": not text,
        "qualitative": (text or "").lower() in QUALITATIVE_VALUES,
        "numeric": numbers,
    }
    return {
        "result_text": text,
        "parse_status": next(
            (status for status, applies in statuses.items() if applies), "non_numeric"
        ),
        "result_value": float(numbers[0].replace(",", "")) if numbers else None,
        "number_count": len(numbers),
        "contradictory": len(numbers) > 1 and set(text) & set(",-:") == set(",-"),
    }


def parse_range(raw_range):
    text = strip(raw_range) or None
    number_pattern = "-?[0-9]+(?:[.,][0-9]+)?"
    normalised = re.sub("[Ll]ess than", "<", text or "")
    match = (
        regex.fullmatch(
            f"<=?{WHITESPACE_PATTERN}*(?P<high>{number_pattern})", normalised
        )
        or regex.fullmatch(
            f">=?{WHITESPACE_PATTERN}*(?P<low>{number_pattern})", normalised
        )
        or regex.search(
            f"(?P<low>{number_pattern}){WHITESPACE_PATTERN}*[-–tToO]+{WHITESPACE_PATTERN}*(?P<high>{number_pattern})",
            normalised,
        )
    )
    bounds = {
        side: float(digits.replace(",", ""))
        for side, digits in (match.groupdict() if match else {}).items()
    }
    return {
        "range_text": text,
        "range_low": bounds.get("low"),
        "range_high": bounds.get("high"),
    }


def parse_pairs(text):
    pattern = rf"([A-Za-z][A-Za-z0-9 +/()%'._-]{{1,80}}?){WHITESPACE_PATTERN}*[-:=]{WHITESPACE_PATTERN}*(-?[0-9]+(?:[.,][0-9]+)?)"
    return regex.findall(pattern, text or "")


def parse_age(raw_age):
    text = strip(raw_age) or None
    age = {"age_text": text, "age_years": None, "age_months": None, "age_days": None}
    if text is None or "redacted" in text.lower():
        return age
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        return age | {"age_years": float(text)}
    remaining = text.replace(" ", "").lower()
    parts = {}
    for unit in "ymd":
        if match := regex.match(
            f"([0-9]+){WHITESPACE_PATTERN}*{unit}{WHITESPACE_PATTERN}*", remaining
        ):
            parts[unit], remaining = int(match[1]), remaining[match.end() :]
    if not parts:
        return age
    years = sum(
        Fraction(parts.get(unit, 0), per_year)
        for unit, per_year in zip("ymd", (1, 12, 365))
    )
    return age | {
        "age_years": float(round(years, 4)),
        "age_months": parts.get("m", 0),
        "age_days": parts.get("d", 0),
    }


def parse_gender(raw_gender):
    gender_aliases = {
        "male": ("m", "male", "man"),
        "female": ("f", "female", "woman"),
        "other": ("o", "other"),
    }
    return next(
        (
            gender
            for gender, aliases in gender_aliases.items()
            if (strip(raw_gender) or "").lower() in aliases
        ),
        None,
    )


def parse_date(raw_date, formats):
    text = strip(raw_date) or ""
    for date_format in formats:
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            pass
    parts = re.split("[-/. ]", re.sub(r" [0-9]{2}:[0-9]{2}\Z", "", text))
    for order in ((0, 1, 2), (2, 1, 0), (2, 0, 1)) if len(parts) == 3 else ():
        year, month, day = (parts[idx] for idx in order)
        month = str(MONTH_NUMBERS.get(month.lower(), month))
        if re.fullmatch("[0-9]{4} [0-9]{1,2} [0-9]{1,2}", f"{year} {month} {day}"):
            try:
                return date(int(year), int(month), int(day))
            except ValueError:
                pass
    return None


def join_notes(notes):
    return "; ".join(filter(None, notes)) if isinstance(notes, list) else notes


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for idx, right_char in enumerate(right):
            row.append(
                prev_row[idx] + 1
                if left_char == right_char
                else max(prev_row[idx + 1], row[-1])
            )
    return row[-1]


def token_set_similarity(left, right):
    left_tokens = set(left.split())
    right_tokens = set(right.split())
    shared = sorted(left_tokens & right_tokens)
    shared_text, left_text, right_text = (
        " ".join(shared + sorted(diff))
        for diff in (set(), left_tokens - right_tokens, right_tokens - left_tokens)
    )
    pairs = (
        (left_text, right_text),
        (shared_text, left_text),
        (shared_text, right_text),
    )
    return max(Fraction(2 * lcs_length(a, b), len(a) + len(b) or 1) for a, b in pairs)


def medicine_key(raw_name):
    """Return the lookup key for a medicine name, or None if the name is missing or a placeholder."""
    if raw_name is None or re.sub("[./ ]", "", strip(raw_name).lower()) in (
        "na",
        "nil",
        "none",
    ):
        return None
    key = normalise_key(
        regex.sub(
            rf"(?i)\A(tab|inj|cap|syp|syrup|powder|sachet|amp)\.?{WHITESPACE_PATTERN}+",
            "",
            strip(raw_name),
        )
    )
    return None if key in ("", "na", "nil", "none", "if") else key
