"""Count tokens per document in flat, unindexed token files where a separator id terminates each document."""

from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
)

from keepline.llm.batches import to_list_array, limit_arrow_batch_size
from keepline.operators.ordering import with_running_totals
from keepline.sources.files import qualify_path
from keepline.sources.workspace import stage_table

BLOCK_TOKENS = 2**22
BLOCKS_PER_TASK = 32


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_type: str = "<u2",
    name_pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document with ``file``, ``document``, ``token_offset``, ``n_tokens`` and ``terminated``.

    The files under ``path`` contain only integers of the NumPy dtype ``token_type``. They are scanned in blocks, and
    each block is split into segments at its separators. A prefix sum over the blocks assigns each segment a document
    index. Segments at block boundaries are aggregated by that index, so a document can span any number of blocks.

    If PyArrow can open the file system, the blocks of a large file are distributed across tasks. On other file systems,
    such as ``viewfs`` or ``s3a``, Spark reads each file in a single task and fails on files larger than 2 GB.

    ``document`` and ``token_offset`` are zero-based. ``n_tokens`` excludes the separator, so consecutive separators
    produce a document of 0 tokens. Tokens after a file's last separator form a document with ``terminated`` false.
    Empty files produce no rows, and trailing bytes that do not form a whole token are ignored. Documents and files are
    not deduplicated.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    width = np.dtype(token_type).itemsize
    files = reader.load(path).selectExpr(
        "_metadata.file_path as file", f"length div {width} as tokens", "content"
    )
    block_starts = explode(sequence(lit(0), col("tokens") - 1, lit(block_tokens)))
    block_size = least(col("tokens") - col("start"), lit(block_tokens)).alias("size")
    blocks = (
        files.filter("tokens > 0")
        .withColumn("start", block_starts)
        .select("file", "start", block_size, "content")
    )
    if _is_arrow_readable(qualify_path(spark, path)):
        num_partitions = max(
            blocks.count() // BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        blocks = blocks.drop("content").repartition(num_partitions)
    else:
        limit_arrow_batch_size(spark)
        blocks = blocks.withColumn(
            "content", expr(f"substring(content, start * {width} + 1, size * {width})")
        )

    scan = partial(_find_separators, separator=separator, token_type=token_type)
    scanned = blocks.mapInArrow(
        scan, "file string, start long, size long, separators array<int>"
    )
    staged = stage_table(scanned.withColumn("ended", size("separators")))
    with_totals = with_running_totals(staged, ["file"], ["start"], ["ended"])

    # A block with n separators has n + 1 segments; the first and last may continue in adjacent blocks.
    def explode_segments(indices_expr: str) -> DataFrame:
        return with_totals.withColumn(
            "stretch", explode(expr(indices_expr))
        ).selectExpr(
            "file",
            "ended_through - ended + stretch as document",
            "start + coalesce(get(separators, stretch - 1) + 1, 0) as token_offset",
            "start + coalesce(get(separators, stretch), size) - token_offset as n_tokens",
            "stretch < ended as terminated",
        )

    aggs = [F.min("token_offset"), F.sum("n_tokens"), bool_or("terminated")]
    interior_docs = explode_segments("if(ended > 1, sequence(1, ended - 1), null)")
    boundary_docs = (
        explode_segments("array_distinct(array(0, ended))")
        .groupBy("file", "document")
        .agg(*aggs)
    )
    return interior_docs.union(boundary_docs).filter("terminated or n_tokens > 0")


def _is_arrow_readable(uri: str) -> bool:
    parsed_uri = urlsplit(uri)
    try:
        FileSystem.from_uri(f"{parsed_uri.scheme}://{parsed_uri.netloc}/")
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_range(uri: str, offset: int, length: int) -> bytes:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        return file.read_at(length, offset)


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, token_type: str
) -> Iterator[pa.RecordBatch]:
    width = np.dtype(token_type).itemsize
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            content = block.get("content") or _read_range(
                block["file"], block["start"] * width, block["size"] * width
            )
            positions = np.flatnonzero(
                np.frombuffer(content, dtype=token_type) == separator
            ).astype(np.int32)
            block_metadata = batch.select(["file", "start", "size"]).slice(row_index, 1)
            yield block_metadata.append_column(
                "separators", to_list_array(positions, np.array([len(positions)]))
            )
