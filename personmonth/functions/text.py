"""Expressions for cleaning labels and extracting codes from keys and file names."""

from collections.abc import Mapping

from personmonth.functions.sql import literal

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Label annotation for industries that have both annual and quarterly data.
FREQUENCY_NOTE = " (A,Q)"

# Industry code pattern: at least two digits, or a range such as 31-33.
INDUSTRY_CODE = "[0-9]+-?[0-9]+"


def matches(text: str, pattern: str) -> str:
    """Check for a full regex match. Avoids ``$``, which would accept a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def first_match(text: str, pattern: str) -> str:
    """Return the first match of the pattern, or null if there is none."""
    return f"regexp_substr({text}, {literal(pattern)})"


def strip(text: str) -> str:
    """Strip surrounding whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def recode(code: str, replacements: Mapping[str, str]) -> str:
    """Map a code to its replacement, leaving unmapped codes unchanged."""
    cases = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in replacements.items()
    )
    return f"CASE {code} {cases} ELSE {code} END" if cases else code


def extract_industry_code(key: str) -> str:
    """Extract the numeric code from an industry key: ``31`` for ``31MF``, null for ``4A0``."""
    return first_match(key, INDUSTRY_CODE)


def format_industry_label(description: str) -> str:
    """Remove the frequency note so the description matches the accounts workbook labels."""
    return f"replace({description}, {literal(FREQUENCY_NOTE)}, '')"
