"""Token ids in Parquet list columns, laid out for selective reads.

One row per document, in the order of its id. Token ids are dictionary-encoded, the sorted
ids and offsets delta-encoded (Parquet's second format version), row groups have a set size,
and pages are small enough for the page index to skip most of a file when a range of
documents is asked for.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.llm.encoding import library_encoder
from textpulse.llm.words import texts_of

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
ROW_GROUP_BYTES = 64 << 20
ROWS_PER_PAGE = 2_000


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Encode the ``text`` of all ``docs``, append ``end_id`` and write the ids to ``folder``.

    Rows are sorted by ``doc_id`` (null first; equal ids by text) across all files. A null
    text counts as empty. Other columns are left out. The folder must not exist yet.
    """

    def encoded(batches):
        encode, part, start = library_encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = [encode(text) + end for text in texts_of(rows["text"])]
                ends = np.cumsum([len(x) // 4 for x in ids])
                offsets = np.concatenate([[0], ends])
                tokens = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                )
                columns = [
                    rows["doc_id"],
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(start + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    tokens,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "tokens"])
                start += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(encoded, SCHEMA).write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.block.size": str(row_group_bytes),
            "parquet.page.row.count.limit": str(ROWS_PER_PAGE),
            "parquet.enable.dictionary": "true",
            "parquet.enable.dictionary#doc_id": "false",
            "parquet.enable.dictionary#part_start": "false",
            "parquet.enable.dictionary#n_tokens": "false",
        }
    ).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before this one in the whole folder. Filters
    on ``doc_id`` and a choice of columns reach the files.
    """
    files = spark.read.schema(SCHEMA).parquet(folder)
    starts, total = [], 0
    for part, tokens in sorted(map(tuple, files.groupBy("part").agg(F.sum("n_tokens")).collect())):
        starts.append((part, total))
        total += tokens
    offsets = spark.createDataFrame(starts, "part int, before long")
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "tokens"
    )


@F.arrow_udf(T.LongType())
def tokens_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of token ids written as little-endian unsigned 32-bit integers."""
    offsets = tokens.offsets.to_numpy()
    ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())
