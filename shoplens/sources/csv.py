"""Headed CSV import and export that round-trips losslessly.

Spark's CSV defaults lose data in three ways, each switched off here: quotes
are escaped with a backslash (we double them, as spreadsheets do), leading and
trailing spaces are trimmed on write (we keep them), and columns bind by
position (we check the header against the declared schema).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

# On read, Spark turns a field equal to nullValue into null, and it sees both
# an unquoted empty field and a quoted "" as empty text. A nullValue that
# never occurs in text (NUL) leaves the empty unquoted field as the only null,
# so "" reads back as the empty string.
_READ_NULL = "\u0000"


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST"
) -> DataFrame:
    """A headed CSV folder or file read under ``schema``.

    Quoted fields may span lines; an empty unquoted field is null, a quoted
    empty field ``""`` is the empty string.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", _READ_NULL)
        .option("emptyValue", "")
        .option("mode", mode)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV to the new folder ``path`` (an existing path is an error).

    Text with commas, quotes or line breaks is quoted with inner quotes doubled;
    nulls are empty fields and empty strings ``""``. ``single_file`` coalesces to
    one part file, for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def export_result(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    single_file: bool = False,
) -> DataFrame:
    """Export an analysis result sorted by ``order_by`` and return the file contents, sorted.

    The written files are globally ordered (part files follow the range
    partitioning of the sort). The returned frame reads the export back, so
    the result is computed once and its lineage ends at the files.
    """
    write_csv(df.orderBy(*order_by), path, single_file=single_file)
    return read_csv(df.sparkSession, path, df.schema).orderBy(*order_by)
