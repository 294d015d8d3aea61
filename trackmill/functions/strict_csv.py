"""Strict parsing of CSV records. `from_csv` repairs stray and unclosed quotes instead of reporting them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. The possessive quantifiers
# keep matching time linear and stack depth constant, regardless of line length.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def parse_csv_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse `line` into a map of `field_names` to unquoted values; null if malformed or the field count differs."""
    terminated_line = concat(line, lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{FIELD_PATTERN}),){{{len(field_names)}}}\z"
    )
    raw_fields = regexp_extract_all(terminated_line, lit(f"({FIELD_PATTERN}),"), 1)
    # Fast path: most records have no quotes, so splitting on commas gives the same result as the regexes.
    split_fields = split(line, ",")
    use_fast_path = ~line.contains('"') & (size(split_fields) == len(field_names))
    values = when(use_fast_path, split_fields).when(
        is_well_formed, transform(raw_fields, _unquote)
    )
    return map_from_arrays(lit(list(field_names)), values)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
