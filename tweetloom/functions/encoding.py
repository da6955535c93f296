"""Parsing and encoding helpers for JSON, Base64 and delimited text."""

import operator
import re
import secrets
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    base64,
    concat,
    equal_null,
    exists,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tweetloom.functions.arrays import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Random, so that input data cannot forge it.
_NONCE = str(10**18 + secrets.randbelow(8 * 10**18))

# JSON token patterns. `\G` anchors each match to the previous one, so none starts inside a string.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_INTEGER = r"-?(?:0|[1-9]\d*+)(?![\d.eE-])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE-])"
_NEXT_FLOAT = rf'\G((?:{_STRING}|[^"\d-]++|{_INTEGER})*+)({_NUMBER})'
_NEXT_INTEGER = rf'\G((?:{_STRING}|[^"\d-]++|(?!{_INTEGER}){_NUMBER})*+){_INTEGER}'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}(?=\s*+:))*+){_STRING}'

# Matches strings that the parser may have reserialized from -0, a float, an array or an object.
_RESERIALIZED_PATTERN = r'^(?:0$|-?\d+\.\d+(?:E-?\d+)?$|"?-?Infinity|[\[{].*[\]}]$)'


def from_strict_json(text: Column, data_type: str) -> Column:
    """Parse JSON, returning null unless the text is exactly one value that matches `data_type`.

    `from_json` alone ignores trailing content and returns partial results on a schema mismatch.
    Here the text is parsed as the first element of an array, followed by a sentinel. The sentinel
    stays in second position only if the text neither added an element nor closed the array. The
    first leaf field of the type must be a string or a bigint.
    """
    sentinel, path = _sentinel(DataType.fromDDL(data_type))
    envelope = from_json(
        concat(lit(f'{{"_{_NONCE}":['), text, lit(f",{sentinel}]}}")),
        f"_{_NONCE} array<{data_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[f"_{_NONCE}"]
        nonce = get(values, 1)
        for step in path:
            nonce = get(nonce, step) if step == 0 else nonce[step]
        return when(
            parsed["corrupt"].isNull() & (nonce.cast("string") == _NONCE), values[0]
        )

    return let(envelope, unwrap)


def _sentinel(data_type: DataType) -> tuple[str, list[str | int]]:
    """Return a JSON value of the given type that contains the nonce, and the path to the nonce."""
    if isinstance(data_type, StructType):
        inner, path = _sentinel(data_type[0].dataType)
        return f'{{"{data_type[0].name}":{inner}}}', [data_type[0].name, *path]
    if isinstance(data_type, ArrayType):
        inner, path = _sentinel(data_type.elementType)
        return f"[{inner}]", [0, *path]
    return _NONCE, []


def from_exact_json(text: Column, data_type: str) -> Column:
    """Like `from_strict_json`, but preserve the source formatting of numbers in string fields.

    Only values that may contain such a number are reparsed, with their floats quoted and wrapped
    in markers. The schema must therefore have no floating-point fields.
    """
    quoted = regexp_replace(text, _NEXT_FLOAT, f'$1"<{_NONCE}>$2<{_NONCE}>"')
    # -0 is also valid in an integer field, so its placeholder must be a number, not a string.
    marked = regexp_replace(quoted, r"-0(?=\s*+[,\]}])", f"-{_NONCE}")
    signed = regexp_replace(to_json(from_json(marked, data_type)), f"-{_NONCE}", "-0")
    unmarked = regexp_replace(signed, rf'\\"<{_NONCE}>|<{_NONCE}>(?:\\")?', "")

    def restore_number_format(value: Column) -> Column:
        needs_reparse = _may_be_reserialized(value, DataType.fromDDL(data_type))
        return when(needs_reparse, from_json(unmarked, data_type)).otherwise(value)

    return let(from_strict_json(text, data_type), restore_number_format)


def _may_be_reserialized(value: Column, data_type: DataType) -> Column:
    """Check whether any string in the value may have been reserialized by the parser."""
    if isinstance(data_type, StructType):
        checks = (
            _may_be_reserialized(value[field.name], field.dataType)
            for field in data_type
        )
        return reduce(operator.or_, checks)
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda item: _may_be_reserialized(item, data_type.elementType)
        )
    return (
        value.rlike(_RESERIALIZED_PATTERN)
        if isinstance(data_type, StringType)
        else lit(False)
    )


def json_skeleton(text: Column) -> Column:
    """Normalize JSON to its keys and types. The result is valid JSON if and only if the input is.

    Strings and numbers become placeholders and keys are sorted, so documents with the same
    structure compare equal.
    """
    for pattern, placeholder in (
        (_NEXT_STRING_VALUE, '""'),
        (_NEXT_FLOAT, "1.1"),
        (_NEXT_INTEGER, "1"),
    ):
        text = regexp_replace(text, pattern, rf"$1\{placeholder}")

    def sort_keys(skeleton: Column) -> Column:
        def fall_back_if_truncated(sorted_json: Column) -> Column:
            lengths = (
                length(translate(doc, " \t\r\n", "")) for doc in (sorted_json, skeleton)
            )
            return when(equal_null(*lengths), sorted_json).otherwise(skeleton)

        # Parsing as a variant sorts the keys, but drops any content after the first value.
        return let(to_json(try_parse_json(skeleton)), fall_back_if_truncated)

    return let(text, sort_keys)


def base64_line(text: Column | str) -> Column:
    """Encode the text's UTF-8 bytes as padded Base64, without the line breaks Spark inserts."""
    return replace(base64(text), lit("\r\n"), lit(""))


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on a literal separator and drop trailing empty fields."""

    def drop_trailing_empty(fields: Column) -> Column:
        positions = transform(
            fields, lambda field, i: when(field != "", i + 1).otherwise(0)
        )
        return F.slice(fields, 1, array_max(positions))

    return let(split(line, re.escape(separator)), drop_trailing_empty)


def drop_first_char(text: Column) -> Column:
    """Return the text without its first character."""
    return substr(text, lit(2))


def drop_last_char(text: Column) -> Column:
    """Return the text without its last character."""
    return left(text, length(text) - 1)
