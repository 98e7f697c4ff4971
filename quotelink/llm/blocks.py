"""Documents packed into blocks of whole texts, for work on flat byte arrays.

A block is one row: the texts of some documents one after another, compressed. It
is small enough for a task's memory, and large enough that what it exchanges with
other blocks travels as a few packed arrays instead of a row for each value.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelink.llm.store import saved

BLOCK_BYTES = 4_000_000
BLOCK_SCHEMA = "block long, body binary, carried binary"
LAST_ID = np.iinfo(np.int64).max


def pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, 5), 1)


def unpack(body: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.decompress(body))


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as differences, byte by byte, which compress well."""
    steps = np.diff(values, prepend=values[:0].dtype.type(0)) if len(values) else values
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_sorted(body: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(body), np.uint8)
    return np.cumsum(np.ascontiguousarray(raw.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_rows(rows: list[pa.Array]) -> bytes:
    table = pa.table({"rows": pa.chunked_array(rows)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_rows(body: bytes) -> pa.Array:
    return pa.concat_arrays(pa.ipc.open_stream(body).read_all()["rows"].chunks)


def text_blocks(docs: DataFrame, name: str, carried: list[str] | None = None) -> DataFrame:
    """``docs`` (doc_id integer, text) as saved blocks of document ids, text sizes and text bytes.

    A NULL text is an empty one. A text longer than a block has a block of its own. Each
    row without an id is a document of its own: its id is masked, and the number below
    the mask ranks it after the others. Columns named in ``carried`` travel with their
    rows, for ``unpack_rows``.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        ids: list[tuple[int, bool]] = []
        texts: list[bytes] = []
        others: list[pa.Array] = []
        size = unnamed = 0

        def row() -> pa.RecordBatch:
            sizes = np.array([len(t) for t in texts], np.int64)
            known = np.ma.array([i if named else LAST_ID - i for i, named in ids], np.int64, mask=[not named for _, named in ids])
            body = pack(known, sizes, np.frombuffer(b"".join(texts), np.uint8))
            rest = pack_rows(others) if carried else None
            return pa.RecordBatch.from_arrays(
                [pa.array([task << 32 | number]), pa.array([body], pa.binary()), pa.array([rest], pa.binary())],
                ["block", "body", "carried"],
            )

        for batch in batches:
            begin = 0
            for at, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1).cast(pa.binary()))):
                text = text.as_py() or b""
                if texts and size + len(text) > BLOCK_BYTES:
                    others.append(batch.column(2).slice(begin, at - begin))
                    yield row()
                    number, ids, texts, others, size, begin = number + 1, [], [], [], 0, at
                if doc_id.is_valid:
                    ids.append((doc_id.as_py(), True))
                else:
                    ids.append((task << 32 | unnamed, False))
                    unnamed += 1
                texts.append(text)
                size += len(text)
            others.append(batch.column(2).slice(begin))
        if ids:
            yield row()

    rest = F.struct(*carried) if carried else F.lit(None).cast("int")
    return saved(docs.select(F.col("doc_id").cast("long"), "text", rest.alias("rest")).mapInArrow(blocks, BLOCK_SCHEMA), name)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one; the values of a large batch are not all unpacked at once."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def with_replies(blocks: DataFrame, replies: DataFrame) -> DataFrame:
    """``blocks`` with ``replies``, the list of packed arrays that were sent back to each block."""
    grouped = replies.groupBy(F.col("block").alias("_to")).agg(F.collect_list("body").alias("replies"))
    return blocks.join(grouped, F.col("block") == F.col("_to"), "left").drop("_to")
