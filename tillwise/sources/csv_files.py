"""CSV I/O that round-trips any string and distinguishes null, '' and 'null'.

Files are UTF-8 with a header. Null is written as an empty field and an empty string as `""`.
Quotes are escaped by doubling, and quoted values may span multiple lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap their size: each is read by a single task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default would drop NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a directory that must not already exist."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read a CSV directory with `schema`. A mismatched header or malformed value fails the job."""
    # Spark reads both empty fields and `nullValue` as null. The default of '' would also turn
    # `""` into null, so use a random sentinel that does not occur in any file.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, lineSep=line_sep, nullValue=uuid.uuid4().hex)
        .options(mode="FAILFAST", enforceSchema=False, multiLine=True)
        .csv(path)
    )
