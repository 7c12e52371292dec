"""Token ids in Arrow IPC files of equal-length sequences, with random access and no copying.

Documents are laid end to end in ``doc_id`` order and cut into sequences of
``LENGTH`` ids.  A file holds one range of documents in record batches of
``BATCH`` sequences with two fixed-size-list columns: ``ids``, and ``mask``,
which is false where the last sequence is padded.  As all batches but the last
have the same size, an id's place follows from its number, and a memory-mapped
file returns it without decoding.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.saved import saved
from shelfcast.llm.subwords import document_ids
from shelfcast.sources.stage import work_dir

LENGTH = 2048
BATCH = 64


def _opened(uri: str) -> tuple[pa.fs.FileSystem, str]:
    files, path = pa.fs.FileSystem.from_uri(uri)
    return (pa.fs.LocalFileSystem(use_mmap=True) if isinstance(files, pa.fs.LocalFileSystem) else files), path


class TokenWriter:
    """Writes one file; ids fit 16 bits as the vocabulary has fewer than 65,536 entries."""

    SCHEMA = pa.schema([("ids", pa.list_(pa.uint16(), LENGTH)), ("mask", pa.list_(pa.bool_(), LENGTH))])

    def __init__(self, uri: str):
        files, path = _opened(uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = files.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.SCHEMA)
        self.waiting: list[np.ndarray] = []
        self.n = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(np.uint16))
        self.n += len(ids)
        if self.n >= BATCH * LENGTH:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % (BATCH * LENGTH)
            for a in range(0, whole, BATCH * LENGTH):
                self._write(ids[a : a + BATCH * LENGTH])
            self.waiting, self.n = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        short = -len(ids) % LENGTH
        mask = np.arange(len(ids) + short) < len(ids)
        ids = np.pad(ids, (0, short))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), LENGTH) for x in (ids, mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.SCHEMA))

    def close(self) -> None:
        if self.n:
            self._write(np.concatenate(self.waiting))
        self.file.close()
        self.sink.close()


class TokenFile:
    """Random access to a written file."""

    def __init__(self, uri: str):
        files, path = _opened(uri)
        self.file = pa.ipc.open_file(files.open_input_file(path))

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and mask of sequence ``k``."""
        batch = self.file.get_batch(k // BATCH)
        ids, mask = (batch[c][k % BATCH].values for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from number ``start`` on."""
        size, parts = BATCH * LENGTH, []
        for k in range(start // size, -(-(start + n) // size)):
            flat = self.file.get_batch(k)["ids"].flatten().to_numpy()
            parts.append(flat[max(start - k * size, 0) : start + n - k * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint16)])


def write_tokens(docs: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """Encode whole texts and write them in ascending ``doc_id`` order; returns the saved index.

    The index has a row per document: ``doc_id``, ``file``, ``shard`` (files in
    order), ``begin`` (its first id's number in the file) and ``n_tokens``,
    each document's end id included.  A null text is empty; null ids come
    first; rows with one doc_id follow each other in the order of their text's
    hash.  An attempt that dies leaves a file that the index doesn't name.
    """
    target = f"{folder or work_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        uri = f"{target}/{shard:06d}-{uuid.uuid4().hex}.arrow"
        writer, begin = None, 0
        for batch in batches:
            writer = writer or TokenWriter(uri)
            sizes = []
            for ids in document_ids(batch["text"], vocabulary):
                writer.add(ids)
                sizes.append(len(ids))
            ends = begin + np.cumsum(sizes, dtype=np.int64)
            n = len(sizes)
            columns = [batch["doc_id"], pa.array([uri] * n, pa.string()), pa.array([shard] * n, pa.int64())]
            columns += [pa.array(ends - np.array(sizes, np.int64)), pa.array(sizes, pa.int64())]
            begin = int(ends[-1]) if n else begin
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "shard", "begin", "n_tokens"])
        if writer:
            writer.close()

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("tie"))
        .repartitionByRange(parts, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return saved(ordered.mapInArrow(write, f"doc_id {kind}, file string, shard long, begin long, n_tokens long"))


def read_tokens(index: DataFrame) -> DataFrame:
    """Read every document of an index back from its file.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, begin, n in zip(*(batch[c].to_pylist() for c in ("file", "begin", "n_tokens"))):
                if uri != name:
                    name, file = uri, TokenFile(uri)
                sums.append(zlib.crc32(file.ids(begin, n).astype("<u4")))
            yield batch.select(["doc_id", "shard", "begin", "n_tokens"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    kind = index.schema["doc_id"].dataType.simpleString()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")
    )
    return (
        index.mapInArrow(read, f"doc_id {kind}, shard long, begin long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(shards), "shard")  # a row for each file
        .select("doc_id", (F.col("ahead") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
    )
