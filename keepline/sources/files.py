"""Read and write small metadata files and list directories using the Hadoop FileSystem API."""

import json
from typing import Any

from pyspark.sql import SparkSession

from keepline.errors import MissingInputError


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file or directory's size and modification time, used to detect rewrites."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    status = file_system.getFileStatus(hadoop_path)
    # Directory modification times are synthetic on object stores, so use those of the files inside.
    entries = file_system.listStatus(hadoop_path) if status.isDirectory() else [status]
    return f"{size} bytes at {max((entry.getModificationTime() for entry in entries if entry.isFile()), default=0)}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise MissingInputError(f"File not found: {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(
        spark,
        path,
        json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
