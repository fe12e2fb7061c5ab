"""Text rendering of wide rows in the relational database's CSV spelling.

The original export used the database's ``COPY ... CSV`` output. These
expressions reproduce its value spelling with built-in functions:

* timestamps as ``YYYY-MM-DD HH:MM:SS`` plus a fraction without trailing
  zeros when it is nonzero (Spark's cast of a zone-less timestamp);
* arrays as ``{a,b}`` with ``NULL`` for a null element, and double quotes
  around elements that are empty, spell NULL in any case, or hold white
  space, a comma, a brace, a quote or a backslash (the latter two escaped
  with a backslash);
* integers in plain decimal, strings unchanged, doubles as any text that
  parses back to the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that force an array element into double quotes: white space,
# comma, braces, double quote and backslash.
ARRAY_QUOTE_PATTERN = r'[\s,{}"\\]'


def _array_element(e: Column) -> Column:
    needs_quotes = (e == F.lit("")) | (F.upper(e) == F.lit("NULL")) | e.rlike(ARRAY_QUOTE_PATTERN)
    escaped = F.regexp_replace(F.regexp_replace(e, r"\\", r"\\\\"), '"', '\\\\"')
    return (F.when(e.isNull(), F.lit("NULL"))
            .when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"')))
            .otherwise(e))


def array_text(c: Column) -> Column:
    """Database array literal of a string array; NULL array stays NULL."""
    return F.concat(F.lit("{"), F.array_join(F.transform(c, _array_element), ","), F.lit("}"))


def value_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        return array_text(c)
    return c.cast("string")


def render_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column rendered as text; SQL NULL stays NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = columns or df.columns
    return df.select([value_text(F.col(c), types[c]).alias(c) for c in columns])
