"""Strict JSON-lines parsing with built-in expressions.

A line is valid when, after stripping surrounding whitespace, it is exactly one
JSON object in strict JSON: double-quoted keys and strings, no NaN, no leading
zeros, no trailing comma and nothing after the closing brace. If a key is
repeated, its last value counts.

Spark's JSON parser stops after the first complete value and ignores what
follows. So the line is parsed as the first of two array elements; the second
holds a digest of the line, which no line can contain. Only a line that is one
complete object followed by nothing yields exactly these two elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.text import strip_whitespace

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}
_END = "digest of the line"
# Everything up to the next number outside of strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_json_lines(df: DataFrame, line_col: str, keys: list[str]) -> DataFrame:
    """Add ``_blank``, ``_valid`` and one text column per top-level key.

    A JSON string gives its content, a number its text as written, a nested
    value its JSON text; JSON null and absent keys give NULL. Columns of lines
    that are not valid are NULL.
    """
    text, digest = F.col("_line_text"), F.md5("_line_text")
    fields = "".join(f", `{k}`: variant" for k in keys)
    parsed = (df.withColumn("_line_text", strip_whitespace(line_col))
              .withColumn("_parsed", _once(F.from_json(
                  F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), digest, F.lit('"}]')),
                  f"array<struct<`{_END}`: string{fields}>>", _STRICT))))
    if keys:
        # Parsing a number drops how it was written, so numbers are also read as strings.
        parsed = parsed.withColumn("_quoted", _once(F.from_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'),
                                                                ", ".join(f"`{k}` string" for k in keys), _STRICT)))
    first, second = F.get("_parsed", F.lit(0)), F.get("_parsed", F.lit(1))
    valid = F.coalesce((F.size("_parsed") == 2) & first.isNotNull() & (second[_END] == digest), F.lit(False))
    flagged = parsed.withColumn("_blank", F.coalesce(text == "", F.lit(True))).withColumn("_valid", valid)
    columns = [F.when(F.col("_valid"), _field_text(first[k], F.col("_quoted")[k])).alias(k) for k in keys]
    return flagged.select(*[F.col(c) for c in df.columns], "_blank", "_valid", *columns)


def _once(value: Column) -> Column:
    """``value``, computed once per row: an expression with a random part is never
    copied into the filters and columns that use it."""
    return F.when(F.rand() >= 0, value)


def _field_text(value: Column, spelled: Column) -> Column:
    """The text of a value; ``spelled`` is the same value from the line whose numbers are quoted."""
    is_number = F.coalesce(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.lit(False))
    return F.when(is_number, spelled).otherwise(F.try_variant_get(value, "$", "string"))
