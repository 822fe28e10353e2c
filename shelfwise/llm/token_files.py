"""Token streams as Arrow files of equal-length sequences.

``write_token_files`` orders documents by id, encodes them and writes one pair
of Arrow IPC files per range of ids:

* ``*.tokens.arrow``: ``ids`` and ``mask``, both fixed-size lists of
  ``sequence_length``.  The values of a column are contiguous, so a reader maps
  the file and slices any sequence, or any run of tokens, without copying.
  ``mask`` is false on the padding after the last document of a file.
* ``*.documents.arrow``: ``doc_id``, ``start`` and ``n_tokens``, the place of
  every document in its file's stream.

A task that runs twice writes under another name.  Only the files listed in
the manifest, which Spark commits, belong to the result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokens import encoder_for_tasks
from shelfwise.session import scratch_path

SEQUENCES_PER_BATCH = 128
#: Chunks of text that a Python worker remembers with their ids, 200 MB at most for usual words.
REMEMBERED_CHUNKS = 1_000_000


class _SequenceWriter:
    """Cuts a stream of ids into full sequences and writes them in batches."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.dtype, self.waiting, self.n = length, id_type.to_pandas_dtype(), [], 0
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.n += len(ids)
        if self.n >= SEQUENCES_PER_BATCH * self.length:
            stream = np.concatenate(self.waiting)
            full = len(stream) - len(stream) % self.length
            self._write(stream[:full], full)
            self.waiting, self.n = [stream[full:]], len(stream) - full

    def _write(self, stream: np.ndarray, real: int) -> None:
        columns = [stream, np.arange(len(stream)) < real]
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if self.n:
            stream = np.concatenate(self.waiting)
            self._write(np.pad(stream, (0, -len(stream) % self.length)), len(stream))
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      sequence_length: int = 2048) -> DataFrame:
    """Write the token files of ``docs`` (doc_id, text; other columns are
    ignored) and return their manifest, one row per file pair: tokens_path,
    documents_path, first_doc, n_tokens and start, the tokens in all earlier
    files.  A null or empty text is its end id alone.  No documents: no files.
    Rows that share a doc_id each count, in any order among themselves."""
    task_encoder = encoder_for_tasks(docs.sparkSession, tokenizer_path, REMEMBERED_CHUNKS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder()
        id_type = pa.uint16() if encoder.vocabulary_size <= 1 << 16 else pa.uint32()
        end = np.array([end_id], np.uint32)
        sequences, doc_ids, lengths = None, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if sequences is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root)
                    name = uuid.uuid4().hex
                    sink = store.open_output_stream(f"{root}/{name}.tokens.arrow")
                    sequences = _SequenceWriter(sink, sequence_length, id_type)
                ids = np.append(np.frombuffer(encoder.encode(text.as_py()), np.uint32), end)
                sequences.add(ids)
                doc_ids.append(doc_id)
                lengths.append(len(ids))
        if sequences is None:
            return
        sequences.close()
        sink.close()
        starts = np.cumsum([0, *lengths])
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": starts[:-1],
                          "n_tokens": pa.array(lengths, pa.int64())})
        with store.open_output_stream(f"{root}/{name}.documents.arrow") as out, \
                pa.ipc.new_file(out, index.schema) as writer:
            writer.write_table(index)
        yield pa.RecordBatch.from_pydict({
            "tokens_path": [f"{folder}/{name}.tokens.arrow"], "documents_path": [f"{folder}/{name}.documents.arrow"],
            "first_doc": pa.array(doc_ids[:1], pa.int64()), "n_tokens": pa.array(starts[-1:], pa.int64())})

    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "tokens_path string, documents_path string, first_doc long, n_tokens long") \
        .write.parquet(f"{folder}/manifest")
    # One row per file pair: small enough to number in one task.
    earlier = Window.orderBy("first_doc", "tokens_path").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest") \
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(name))
    return pa.ipc.open_file(store.open_input_file(name))


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read every document back from the files: doc_id, start (tokens of all
    documents before it), n_tokens, and ids_crc32, the checksum of its ids as
    little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens, at = _open(row["tokens_path"]), 0
            stream, held = np.empty(0, np.uint32), 0
            index = _open(row["documents_path"])
            for part in map(index.get_batch, range(index.num_record_batches)):
                checksums = []
                for n in part["n_tokens"].to_pylist():
                    while len(stream) - held < n:
                        more = tokens.get_batch(at)["ids"].flatten().to_numpy()
                        stream, held, at = np.concatenate([stream[held:], more]), 0, at + 1
                    checksums.append(zlib.crc32(stream[held:held + n].astype("<u4").tobytes()))
                    held += n
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "start": pa.array(part["start"].to_numpy() + row["start"]),
                    "n_tokens": part["n_tokens"], "ids_crc32": pa.array(checksums, pa.int64())})

    # With a number given, adaptive execution leaves each file pair a task of its own.
    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_to_files(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write token files to a fresh shared folder and read every document back."""
    folder = scratch_path(docs.sparkSession, "token-files")
    return read_documents(write_token_files(docs, tokenizer_path, folder, end_id))
