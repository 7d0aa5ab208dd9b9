"""Read and write CSV using a shared dialect (RFC 4180, UTF-8, headers) that round-trips any text losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(
    frame: DataFrame,
    folder: str,
    mode: str = "overwrite",
    partition_by: str | None = None,
) -> None:
    frame.write.save(
        folder, "csv", mode, partition_by, **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    )


def read_csv(
    spark: SparkSession, folder: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV with an explicit schema. A mismatched header or malformed value fails the job."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_DIALECT, **strict_options).csv(folder)
