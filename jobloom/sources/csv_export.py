"""CSV sinks for the wide table.

Part files are written in parallel, each with the 42-column header; nothing is
funnelled through one task. Values are first rendered as text (see
:mod:`jobloom.functions.render`) and written with double-quote escaping and
no trimming, so padded strings survive and an empty string differs from
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobloom.functions.render import render_text

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options that read the text back with the same quoting. NULL is an empty field and an empty
# text a quoted one; a spelling of NULL that no text has keeps the two apart.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Render ``df`` as text and write it as CSV with a header to ``path``."""
    render_text(df).write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def csv_export(wide: DataFrame, path: str) -> None:
    """Export wide rows to ``path``, replacing what was there."""
    write_csv(wide, path, "overwrite")
