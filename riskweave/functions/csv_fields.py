"""Strict CSV line parsing.

``from_csv`` is too permissive for validating incoming files: it repairs malformed quotes, pads short
lines, and parses ``+5``, ``1e3`` or ``NaN`` as numbers. These expressions accept only the agreed formats.
"""

from riskweave.functions.formulas import literal

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. The possessive
# quantifiers keep matching linear in the length of the line.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Accepted format for each data type. A double overflows beyond 308 digits.
_TYPE_PATTERNS = {
    "int": r"\A-?[0-9]++\z",
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?0*[0-9]{1,308}+(?:\.[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_fields(line: str) -> str:
    """Split a line into the texts of its fields, unquoted but not trimmed. Null if its quotes are not balanced."""
    quoted_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {literal(_LINE_PATTERN)} THEN transform({quoted_fields}, field -> {unquoted})
    END"""


def parse_field(text: str, data_type: str) -> str:
    """Parse a field as the SQL type ``data_type``. Empty, malformed and out-of-range values become null."""
    if data_type == "string":
        return f"if({text} != '', {text}, NULL)"
    return f"if({text} RLIKE {literal(_TYPE_PATTERNS[data_type])}, try_cast({text} AS {data_type}), NULL)"
