"""Parse CSV records with Spark's parser, mapping fields to columns by each file's own header.

Spark's file reader maps columns by position using a single schema, but landed files vary in their columns
and column order. Each record is therefore parsed with a schema as wide as its header. The corrupt-record
column flags field count mismatches, and fields are then looked up by header name.
Records without quotes bypass the parser and are split on commas.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcover.operators.columns import with_columns_once
from pedalcover.sources.schemas import Field

# A field with its leading comma: an optional quoted part, then any text up to the next comma.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)")?+([^,]*+)'
# An RFC 4180 field. Unquoted U+FFFF is excluded because Spark's parser treats it as a line ending.
_WELL_FORMED_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\uFFFF]*+)'
_MAX_FIELDS = 20_000

# The parser drops NUL characters inside quotes, so they are escaped before parsing and restored afterwards.
_ESCAPE_SEQUENCES = {r"\u0001": r"\u0001a", r"\u0000": r"\u0001b"}

# Checked before casting, because Spark also accepts Java literals such as 12f, 40.7D and 0x1p3.
_NUMBER_PATTERN = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*$"


def field_count_sql(header: str) -> str:
    """Return SQL that counts the fields in a header."""
    return f"regexp_count(',' || {header}, r'{_FIELD_PATTERN}')"


def parse_records(
    record_lists: DataFrame, fields: Sequence[Field], field_counts: Collection[int]
) -> DataFrame:
    """Explode rows of `header` and `records` into one row per `record`, with is_record and the typed fields.

    `field_counts` must include the field count of every header. is_record is false if a record has no header
    or a different field count from its header, and for the single row produced by a null `records` array.
    Other columns pass through. Empty fields, missing columns and unparseable numbers become null.
    If a header has duplicate column names, the first occurrence is used.
    """
    passthrough_cols = [
        name for name in record_lists.columns if name not in ("header", "records")
    ]
    with_headers = _with_values(
        with_columns_once(record_lists, {"_width": F.expr(field_count_sql("header"))}),
        "header",
        field_counts,
    )
    positions = F.array(
        *(F.array_position("_values", field.header) for field in fields)
    )
    with_positions = with_columns_once(with_headers, {"_places": positions})
    records = with_positions.select(
        *passthrough_cols,
        "_width",
        "_places",
        F.explode_outer("records").alias("record"),
    )
    cast_exprs = (
        _cast_field_sql(f"get(_values, int(_places[{i}]) - 1)", field)
        for i, field in enumerate(fields)
    )
    parsed = _with_values(records, "record", field_counts)
    return parsed.selectExpr(
        *cast_exprs, *passthrough_cols, "record", "_values IS NOT NULL AS is_record"
    )


def _with_values(
    df: DataFrame, column: str, field_counts: Collection[int]
) -> DataFrame:
    """Parse `column` into a `_values` array, which is null if the field count differs from `_width`."""
    well_formed_pattern = rf"\A{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN}){{0,{_MAX_FIELDS}}}+\z"
    normalized = f"IF({column} RLIKE r'{well_formed_pattern}', {column}, {_requote_record_sql(column)})"
    for character, escape_sequence in _ESCAPE_SEQUENCES.items():
        normalized = f"replace({normalized}, '{character}', '{escape_sequence}')"
    cases = " ".join(
        f"WHEN {count} THEN {_parse_record_sql(normalized, count)}"
        for count in sorted(field_counts) or [1]
    )
    unquoted = f"filter(array(split({column}, ',')), parts -> size(parts) = _width)"
    values = f"""IF(contains({column}, '"'), {_unescape_values_sql(f"CASE _width {cases} END")}, get({unquoted}, 0))"""
    return with_columns_once(df, {"_values": F.expr(values)})


def _parse_record_sql(record: str, field_count: int) -> str:
    names = [f"field_{i}" for i in range(field_count)]
    schema = ", ".join(f"{name} string" for name in [*names, "corrupt"])
    options = f"""'escape', '"', 'columnNameOfCorruptRecord', 'corrupt', 'maxColumns', '{field_count + _MAX_FIELDS + 1}'"""
    values = f"IF(parsed.corrupt IS NULL, array({', '.join(f'parsed.{name}' for name in names)}), NULL)"
    # Bind the parsed struct to a lambda variable so that from_csv is not re-evaluated for each field.
    return f"transform(array(from_csv({record}, '{schema}', map({options}))), parsed -> {values})[0]"


def _requote_record_sql(record: str) -> str:
    """Return SQL that quotes every field so that stray quotes parse as literal text.

    Keeps at most `_width` + 1 fields, which is enough to detect a field count mismatch.
    """
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all(',' || {record}, r'{_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    quote_field = (
        """(inside, rest) -> concat('"', inside, replace(rest, '"', '""'), '"')"""
    )
    return f"array_join(slice(zip_with({quoted_parts}, {unquoted_parts}, {quote_field}), 1, _width + 1), ',')"


def _unescape_values_sql(values: str) -> str:
    """Return SQL that restores escaped characters in an array of parsed fields."""
    unescaped = "value"
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        unescaped = f"replace({unescaped}, '{escape_sequence}', '{character}')"
    return f"transform({values}, value -> {unescaped})"


def _cast_field_sql(expr: str, field: Field) -> str:
    if field.type == "string":
        expr = f"nullif({expr}, '')"
    elif field.type == "double":
        expr = f"IF({expr} RLIKE r'{_NUMBER_PATTERN}', {expr}, NULL)"
    return f"try_cast({expr} AS {field.type}) AS `{field.name}`"
