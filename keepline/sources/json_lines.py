"""Read and write JSON Lines files with microsecond-precision UTC timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": False,
}


def write_json_lines(
    frame: DataFrame,
    folder: str,
    mode: str = "overwrite",
    partition_by: str | None = None,
) -> None:
    frame.write.save(folder, "json", mode, partition_by, **JSON_OPTIONS)


def read_json_lines(
    spark: SparkSession, folder: str | list[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(folder)
    )
