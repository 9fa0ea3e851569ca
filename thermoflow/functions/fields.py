"""Splitting a raw telemetry line into its comma-separated fields.

The ingest splits at every comma with quotes not treated specially, then drops
empty strings at the end of the list: 'a,,b,,' gives [a, '', b], ',,,' gives []
and the empty line gives [''].  Tabs and carriage returns are ordinary text.
"""

from pyspark.sql import Column, functions as F, types as T

# `\z` is the very end of the text; `$` would also match before a final '\r'.
_ONLY_COMMAS = r"^,+\z"
_TRAILING_COMMAS = r",+\z"


def split_fields(line: Column) -> Column:
    """array<string> of the fields of `line`; NULL stays NULL."""
    return (F.when(line.rlike(_ONLY_COMMAS), F.array().cast(T.ArrayType(T.StringType())))
             .otherwise(F.split(F.regexp_replace(line, _TRAILING_COMMAS, ""), ",", -1)))


def field_count(fields: Column) -> Column:
    """Number of fields as an INT."""
    return F.size(fields).cast("int")


def field(fields: Column, position: int) -> Column:
    """Field at zero-based `position`, NULL when the line is shorter."""
    return F.get(fields, position)
