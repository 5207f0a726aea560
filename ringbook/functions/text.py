"""String parsing expressions: character positions, numbers, JSON and URL-encoded forms."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    size,
    split,
    substring_index,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import DataType

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\s*\z"
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_ENVELOPE_KEY = f"values_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def char_positions(text: Column, char: str) -> Column:
    """Return all zero-based positions of ``char``, in code points. A multi-character string matches nothing."""
    if len(char) != 1:
        return when(text.isNotNull(), array().cast("array<int>"))
    return array_compact(
        transform(split(text, ""), lambda ch, pos: when(ch == char, pos))
    )


def parse_number(text: Column, dtype: DataType | str) -> Column:
    """Cast ``text`` to ``dtype``, or return null if it is not a decimal number or does not fit the type."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype))


def parse_json_strict(text: Column, dtype: str) -> Column:
    """Parse ``text`` as exactly one JSON value of type ``dtype``, or return null.

    Plain ``from_json`` returns partial results for malformed input and ignores anything after the first value.
    An envelope with a trailing sentinel field and a corrupt-record column detects both cases. The envelope key is
    random so that input cannot spoof it. Input that closes the enclosing array early is caught by a length check
    on a second array, which then loses its last element.
    """
    envelope = concat(lit(f'{{"{_ENVELOPE_KEY}":['), text, lit('],"closed":true}'))
    parsed = from_json(
        envelope,
        f"{_ENVELOPE_KEY} array<{dtype}>, closed boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(record: Column) -> Column:
        values = record[_ENVELOPE_KEY]
        is_valid = record["closed"] & isnull(record["broken"]) & (size(values) == 1)
        return when(
            is_valid & (json_array_length(concat(lit("["), text, lit(",0]"))) == 2),
            get(values, 0),
        )

    # Binding the result to a lambda argument evaluates from_json once, however often it is referenced.
    return transform(array(parsed), unwrap)[0]


def extract_form_field(body: Column, name: str) -> Column:
    """Return the decoded value of the last field called ``name`` in a URL-encoded form.

    Returns null if the field is missing or its value has an invalid percent escape.
    """
    form = concat(lit("&"), body)
    marker = f"&{name}="
    value = substring_index(substring_index(form, marker, -1), "&", 1)
    return when(
        form.contains(marker) & ~value.rlike(_INVALID_ESCAPE_PATTERN),
        try_url_decode(value),
    )
