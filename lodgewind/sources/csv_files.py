"""Read and write CSV exports that preserve values on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgewind.sources.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    # Escape quotes by doubling them. By default, backslash and NUL also act as escape characters.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator stops the reader from normalising carriage returns inside fields.
    "lineSep": "\n",
}

# Multiline CSV is not splittable, so cap the file size to keep each read task small.
ROWS_PER_FILE = 250_000

# Entries that Spark leaves in the output directory of a completed or interrupted export.
_EXPORT_FILES_GLOB = "{part-*.csv,_SUCCESS,_temporary}"


def write_csv(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write a directory of UTF-8 CSV files, each with a header. Nulls become empty fields.

    Only a previous export can be overwritten. Any other content at `path` raises `FileExistsError`.
    """
    if not Folder(df.sparkSession, path).holds_only(_EXPORT_FILES_GLOB):
        raise FileExistsError(f"{path} holds something other than a CSV export")
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        mode="overwrite" if overwrite else "error",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def write_if_nonempty(df: DataFrame, path: str) -> bool:
    """Write `df` with `write_csv`. If it is empty, keep any existing output and return False."""
    if df.isEmpty():
        return False
    write_csv(df, path)
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on malformed records or a header that does not match `schema`."""
    return spark.read.schema(schema).csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
