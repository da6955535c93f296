"""Text tokenization, URL removal and masking."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    when,
)

# A word is a maximal run of ASCII letters, digits, apostrophes and hyphens that contains a letter.
# The pattern is anchored and possessive to avoid backtracking over long runs of digits.
_WORD = r"(?<![A-Za-z0-9'-])[0-9'-]*+[A-Za-z][A-Za-z0-9'-]*+"

# Censoring operates on tokens: maximal runs of ASCII letters and digits.
_TOKEN = "[A-Za-z0-9]+"
_TOKEN_DELIMITER = "[^A-Za-z0-9]+"

# Characters that terminate a URL. Under the classic rule these are space, backslash and the
# literal letters t, r and n; previously published scores depend on this behavior.
_CLASSIC_URL_TERMINATORS = r" \\trn"
_WHOLE_URL_TERMINATORS = r" \t\r\n"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    """Extract the words from the text, preserving order, case and duplicates."""
    return _extract_matches(text, _WORD)


def tokens(text: Column) -> Column:
    """Extract the ASCII alphanumeric tokens from the text, in order."""
    return _extract_matches(text, _TOKEN)


def strip_urls(text: Column, whole: bool = False) -> Column:
    """Remove http, https and ftp URLs. If `whole` is set, each URL extends to the next whitespace."""
    terminators = _WHOLE_URL_TERMINATORS if whole else _CLASSIC_URL_TERMINATORS
    return regexp_replace(
        text, f"(?:https?|ftp)://[^{terminators}/$.?#][^{terminators}]*", ""
    )


def rot13(text: Column) -> Column:
    """Apply ROT13 to the ASCII letters in the text."""
    rotated = ascii_lowercase[13:] + ascii_lowercase[:13]
    return translate(
        text, ascii_lowercase + ascii_lowercase.upper(), rotated + rotated.upper()
    )


def mask(token: Column) -> Column:
    """Replace every character of the token except the first and last with an asterisk."""
    return regexp_replace(token, "(?<=.).(?=.)", "*")


def mask_everywhere(text: Column, banned: Column) -> Column:
    """Mask all occurrences of each `banned` token in turn, including inside longer words."""
    return aggregate(banned, text, lambda acc, token: replace(acc, token, mask(token)))


def mask_whole_tokens(text: Column, banned: Column) -> Column:
    """Mask only whole-token matches of the `banned` tokens."""
    segments = transform(
        _extract_matches(text, f"{_TOKEN}|{_TOKEN_DELIMITER}"),
        lambda segment: when(array_contains(banned, segment), mask(segment)).otherwise(
            segment
        ),
    )
    return when(size(banned) > 0, array_join(segments, "")).otherwise(text)


def lower_each(items: Column | str) -> Column:
    """Lowercase each string in an array."""
    return transform(items, lower)
