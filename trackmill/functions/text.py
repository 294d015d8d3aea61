"""Normalization and tokenization of user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    transform,
    trim,
    when,
)

# A word is a maximal sequence of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
# A handle follows an '@' that is not preceded by a word character, which excludes email addresses.
HANDLE_PATTERN = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
# Matches exactly yyyy-MM-dd. Year 0000 is rejected because the calendar has no year zero.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean(text: Column | str) -> Column:
    """Trim and lowercase `text`, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def words(text: Column | str) -> Column:
    """Tokenize `text` into words, preserving order and case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def handles(text: Column | str) -> Column:
    """Extract the distinct, lowercased handles mentioned as `@name` in `text`."""
    mentions = regexp_extract_all(text, lit(HANDLE_PATTERN), 1)
    return array_distinct(transform(mentions, lambda handle: lower(handle)))


def strict_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd, returning null if invalid. A plain cast also accepts '2024-1-5T9'."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))
