"""Byte-level BPE tokenisation that encodes each distinct word in the corpus only once.

1. Texts are split into words. Each block of consecutive texts is dictionary-encoded: it stores its distinct words and,
   for every position, the word's dictionary index (its *slot*).
2. The blocks' words are hash-partitioned, so all occurrences of a word land in one bucket, which encodes it once.
3. The token ids are joined back to their blocks and reassembled in the original word order.

Each word is shuffled once per block regardless of its frequency, which avoids skewed buckets. Words and positions are
shuffled as compressed arrays, because one row for each would make the shuffle several times larger than the corpus.
"""

import hashlib
import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from keepline.llm.batches import (
    to_list_array,
    counts_to_offsets,
    iter_slices,
    run_start_mask,
    iter_text_slices,
    limit_arrow_batch_size,
)
from keepline.llm.byte_pairs import Vocabulary
from keepline.llm.columns import sanitize_text
from keepline.sources.workspace import stage_table

# A block is flushed when it reaches any of these limits, which bounds memory use per task.
BLOCK_POSITIONS = 2**23
BLOCK_WORDS = 2**19
BLOCK_TEXTS = 2**17

BUCKET_WORDS = 2**18

# Approximate number of positions per compressed run, and per slice converted to token ids.
RUN_POSITIONS = 2**20
SLICE_ITEMS = 2**17


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Return one row per input row with the ``keep`` columns, which should be narrow, and the text's token ids.

    No special tokens are added, and texts are never truncated or split. A null or empty text has no ids. Null keys and
    duplicate rows are preserved, empty input gives an empty result, and other columns are not read.
    Blocks are staged in the shared directory so that both sides of the join see the same blocks after a retry.
    """
    encoded = _encode(
        documents, vocabulary, keep, text, lambda ids: {"ids": ids}, "ids array<int>"
    )
    return encoded.select("key.*", col("ids").alias(output))


def encode_and_decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Encode like ``encode_texts``, but output a struct of ``ids``, ``ids_sha256`` and ``decoded_sha256``.

    The digests cover the ids as little-endian 32-bit integers and the decoded bytes, respectively. Decoding runs in
    the task that reassembles the ids, which avoids a second Python worker per task.
    """
    token_bytes = vocabulary.token_bytes()

    def with_digests(ids: pa.ListArray) -> dict[str, pa.Array]:
        id_arrays = (tokens.values.to_numpy().astype("<u4") for tokens in ids)
        inputs = {
            "ids_sha256": id_arrays,
            "decoded_sha256": _decode(ids, token_bytes).to_pylist(),
        }
        digests = {
            name: [hashlib.sha256(value).hexdigest() for value in values]
            for name, values in inputs.items()
        }
        return {"ids": ids, **digests}

    columns = "ids array<int>, ids_sha256 string, decoded_sha256 string"
    encoded = _encode(documents, vocabulary, keep, text, with_digests, columns)
    return encoded.select("key.*", struct(encoded.columns[1:]).alias(output))


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is sent to every task and indexed by id.
    """
    token_bytes = vocabulary.token_bytes()

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode(id_lists[chunk], token_bytes)
                for chunk in iter_slices(_list_lengths(id_lists), SLICE_ITEMS)
            ]
        )

    return decode(ids)


def _decode(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    byte_lists = to_list_array(
        token_bytes.take(pc.if_else(in_vocabulary, ids, None)), _list_lengths(id_lists)
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(byte_lists, b""), None)


def _encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str],
    text: str,
    finish: Callable[[pa.ListArray], dict],
    columns: str,
) -> DataFrame:
    """Return a ``key`` struct of the ``keep`` columns, plus the ``columns`` that ``finish`` derives from token ids."""
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        struct(*keep).alias("key"), sanitize_text(text).alias("text")
    )
    key_type = texts.schema["key"].dataType.toNullable()
    block_schema = StructType.fromDDL(
        "words array<string>, runs array<array<binary>>"
    ).add("keys", ArrayType(key_type))
    raw_blocks = texts.mapInArrow(
        partial(_split_into_blocks, vocabulary=vocabulary), block_schema
    )
    blocks = stage_table(raw_blocks.withColumn("block", monotonically_increasing_id()))

    distinct_count = (
        blocks.select(explode("words").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()[0]
    )
    buckets = max(
        math.ceil(distinct_count / BUCKET_WORDS),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    payload_schema = (
        "block long, bucket int, slots binary, lengths binary, content binary"
    )
    encoded = (
        blocks.select("block", "words")
        .mapInArrow(partial(_partition_words, buckets=buckets), payload_schema)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_encode_bucket, vocabulary=vocabulary), payload_schema)
        .repartition("block")
        .groupBy("block")
        .agg(collect_list(struct("slots", "lengths", "content")).alias("parcels"))
    )
    output_schema = StructType(
        [StructField("key", key_type), *StructType.fromDDL(columns)]
    )
    return (
        blocks.drop("words")
        .join(encoded, "block", "left")
        .mapInArrow(partial(_reassemble_blocks, finish=finish), output_schema)
    )


class _Block:
    def __init__(self) -> None:
        self.slots: dict[str, int] = defaultdict(count().__next__)
        self.keys: list[pa.Array] = []
        self.texts: list[np.ndarray] = []
        self.positions = 0

    def add(self, keys: pa.Array, texts: Iterator[list[str]]) -> None:
        # Copy the keys, because a slice would keep its whole batch in memory.
        self.keys.append(pa.concat_arrays([keys]))
        for words in texts:
            self.texts.append(
                np.fromiter(map(self.slots.__getitem__, words), np.int32, len(words))
            )
            self.positions += len(words)

    def is_full(self) -> bool:
        return (
            self.positions >= BLOCK_POSITIONS
            or len(self.slots) >= BLOCK_WORDS
            or len(self.texts) >= BLOCK_TEXTS
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialise the block as a single row, in which each run holds per-text word counts and slots.

        The most frequent words get the lowest slots, which fit in a one-byte varint.
        """
        words = pa.array(self.slots.keys(), pa.string())
        keys = pa.concat_arrays(self.keys)
        self.slots.clear()
        counts = np.array([len(text) for text in self.texts])
        runs = list(iter_slices(counts, RUN_POSITIONS))
        frequencies = sum(
            np.bincount(np.concatenate(self.texts[run]), minlength=len(words))
            for run in runs
        )
        frequency_order = np.argsort(-frequencies, kind="stable")
        slots = np.argsort(frequency_order).astype(np.int32)
        return pa.record_batch(
            {
                "words": to_list_array(
                    words.take(frequency_order), np.array([len(words)])
                ),
                "runs": [
                    [
                        [
                            _pack_varints(counts[run]),
                            _pack_varints(slots[np.concatenate(self.texts[run])]),
                        ]
                        for run in runs
                    ]
                ],
                "keys": to_list_array(keys, np.array([len(keys)])),
            }
        )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    block = _Block()
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            block.add(batch["key"][chunk], vocabulary.split(batch["text"][chunk]))
            if block.is_full():
                yield block.as_row()
                block = _Block()
    if block.texts:
        yield block.as_row()


def _partition_words(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one payload per block and hash bucket, holding delta-encoded slots, word lengths and word bytes."""
    for batch in batches:
        for block_id, word_list in zip(batch["block"].to_pylist(), batch["words"]):
            if not (words := word_list.values.cast(pa.binary()).to_pylist()):
                continue
            bucket_ids = (
                np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
            )
            order = np.argsort(bucket_ids, kind="stable")
            payloads = []
            for slots in np.split(
                order, np.flatnonzero(run_start_mask(bucket_ids[order]))[1:]
            ):
                bucket_words = [words[slot] for slot in slots.tolist()]
                deltas = _pack_varints(np.diff(slots, prepend=0))
                lengths = _pack_varints(list(map(len, bucket_words)))
                payloads.append(
                    (
                        block_id,
                        bucket_ids[slots[0]],
                        deltas,
                        lengths,
                        zstandard.compress(b"".join(bucket_words)),
                    )
                )
            yield _payloads_to_batch(payloads)


def _encode_bucket(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Replace the word bytes in each payload with token ids. Only the bucket's distinct words are cached in memory."""
    encode = cache(vocabulary.encode_word)
    for batch in batches:
        for chunk in iter_text_slices(batch["content"]):
            payloads = []
            for payload in batch[chunk].to_pylist():
                content, offsets = zstandard.decompress(
                    payload["content"]
                ), counts_to_offsets(_unpack_varints(payload["lengths"]))
                ids = [
                    encode(content[start:end])
                    for start, end in pairwise(offsets.tolist())
                ]
                packed = _pack_varints(list(map(len, ids))), _pack_varints(
                    list(chain.from_iterable(ids))
                )
                payloads.append(
                    (payload["block"], payload["bucket"], payload["slots"], *packed)
                )
            yield _payloads_to_batch(payloads)


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch], finish: Callable[[pa.ListArray], dict]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids_by_slot = _ids_by_slot(block["parcels"].as_py() or [])
            keys = block["keys"].values
            for run in block["runs"]:
                counts, slots = map(_unpack_varints, run.as_py())
                offsets = counts_to_offsets(counts)
                for chunk in iter_slices(counts, SLICE_ITEMS):
                    words = ids_by_slot.take(
                        slots[offsets[chunk.start] : offsets[chunk.stop]]
                    )
                    ids = pa.ListArray.from_arrays(
                        words.offsets.take(counts_to_offsets(counts[chunk])),
                        words.values,
                    )
                    yield pa.record_batch({"key": keys[chunk], **finish(ids)})
                keys = keys[len(counts) :]


def _ids_by_slot(payloads: list[dict]) -> pa.ListArray:
    empty = np.empty(0, dtype=np.int32)
    slots = np.concatenate(
        [empty, *(np.cumsum(_unpack_varints(payload["slots"])) for payload in payloads)]
    )
    lengths = np.concatenate(
        [empty, *(_unpack_varints(payload["lengths"]) for payload in payloads)]
    )
    ids = np.concatenate(
        [empty, *(_unpack_varints(payload["content"]) for payload in payloads)]
    )
    return to_list_array(ids, lengths).take(np.argsort(slots))


def _payloads_to_batch(payloads: list[tuple]) -> pa.RecordBatch:
    binary_fields = dict.fromkeys(("slots", "lengths", "content"), pa.binary())
    payload_type = pa.struct(
        {"block": pa.int64(), "bucket": pa.int32(), **binary_fields}
    )
    return pa.RecordBatch.from_struct_array(pa.array(payloads, payload_type))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _pack_varints(values: Sequence[int] | np.ndarray | pa.Array) -> bytes:
    """Encode integers as zstd-compressed varints, with seven data bits and a continuation bit per byte.

    Bytes are grouped into planes (all first bytes, then all second bytes, and so on) to improve compression.
    """
    remaining = np.asarray(values, dtype=np.int32)
    planes = [len(values).to_bytes(4)]
    while len(remaining):
        has_more = remaining > 127
        planes.append(remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7)
        remaining = remaining[has_more] >> 7
    return zstandard.compress(b"".join(planes))


def _unpack_varints(packed: bytes) -> np.ndarray:
    content = zstandard.decompress(packed)
    return _decode_byte_planes(
        np.frombuffer(content, dtype=np.uint8, offset=4), int.from_bytes(content[:4])
    )


def _decode_byte_planes(planes: np.ndarray, size: int) -> np.ndarray:
    values = (planes[:size] & 127).astype(np.int32)
    has_more = planes[:size] > 127
    if has_more.any():
        values[has_more] |= (
            _decode_byte_planes(planes[size:], np.count_nonzero(has_more)) << 7
        )
    return values
