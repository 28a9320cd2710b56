"""Token ids in Arrow files of equal-length sequences that can be mapped into memory.

Each file holds a range of documents in ascending doc_id order.  Its record
batches have two fixed-size-list columns, the ids and a mask that is 1 where an
id is real, so sequence ``i`` lies at a known place and is read without copying.
Ids take two bytes where the vocabulary allows it, masks one bit.  A second small
file beside it tells where each document starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import map_batches, text_rows, written
from candlewick.llm.tokens import encoder

SEQUENCE = 2048
BATCH_SEQUENCES = 128
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _schema(sequence: int, kind: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(kind, sequence)), ("mask", pa.list_(pa.bool_(), sequence))])


def _sequences(ids: bytes, schema: pa.Schema) -> pa.RecordBatch:
    """Ids as rows of one sequence each, the last one padded with masked zeros."""
    kind, sequence = schema.field(0).type.value_type, schema.field(0).type.list_size
    count = len(ids) // 4
    padded = np.zeros(count + -count % sequence, kind.to_pandas_dtype())
    padded[:count] = np.frombuffer(ids, "<u4")
    columns = (pa.array(padded), pa.array(np.arange(len(padded)) < count))
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(c, sequence) for c in columns], schema=schema)


def _write_part(rows: Iterator[tuple[int, bytes]], store: fs.FileSystem, path: str, schema: pa.Schema) -> tuple[int, int]:
    """Write one file of sequences and its document index; returns documents and ids written."""
    held, start, count = bytearray(), 0, 0
    full = 4 * schema.field(0).type.list_size * BATCH_SEQUENCES
    found: list[tuple[int, int, int]] = []
    with (
        store.open_output_stream(path) as out,
        ipc.new_file(out, schema) as file,
        store.open_output_stream(f"{path}.documents") as index_out,
        ipc.new_file(index_out, DOCUMENTS) as index,
    ):

        def note() -> None:
            columns = zip(*found) if found else ((), (), ())
            index.write_batch(pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=DOCUMENTS))
            found.clear()

        for doc_id, ids in rows:
            found.append((doc_id, start, len(ids) // 4))
            start, count = start + len(ids) // 4, count + 1
            held += ids
            while len(held) >= full:
                file.write_batch(_sequences(bytes(held[:full]), schema))
                del held[:full]
            if len(found) >= 10_000:
                note()
        note()
        if held:
            file.write_batch(_sequences(bytes(held), schema))
    return count, start


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, sequence: int = SEQUENCE
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files below ``folder`` and return the list of files.

    ``folder`` must be reachable by all executors.  Files follow each other in
    ascending doc_id order, a NULL doc_id first; ``first_token`` counts the ids
    of all files before.  ``end_id`` closes every document, so a NULL or empty
    text has one id.  A task writes under a name of its own and renames the file
    when complete, so a repeated task leaves one whole file.  Other columns are
    ignored.  An empty table gives no files.
    """
    store_path = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(store_path)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}.arrow"
        own = f"{root}/.{name}-{task.taskAttemptId()}"
        store.create_dir(root, recursive=True)
        rows = (
            row
            for batch in batches
            for keys, texts in text_rows(batch)
            for row in zip(keys, encoder(tokenizer).encode(texts, end_id))
        )
        ids = pa.uint16() if encoder(tokenizer).size <= 1 << 16 else pa.uint32()
        count, tokens = _write_part(rows, store, own, _schema(sequence, ids))
        for ending in (".documents", ""):
            store.move(own + ending, f"{root}/{name}{ending}")
        if count:
            yield pa.RecordBatch.from_pydict(
                {"part": [task.partitionId()], "file": [f"{store_path}/{name}"], "n_docs": [count], "n_tokens": [tokens]}
            )

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(map_batches(in_order, run, "part long, file string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_sequences(uri: str) -> ipc.RecordBatchFileReader:
    """A reader of one file; a local file is mapped, so its arrays are views of the file."""
    store, path = fs.FileSystem.from_uri(uri)
    local = isinstance(store, fs.LocalFileSystem)
    return ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def read_sequence(reader: ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file."""
    batch, row = reader.get_batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
    width = batch.schema.field(0).type.list_size
    ids, mask = (c.flatten().slice(row * width, width) for c in batch.columns)
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_documents(files: DataFrame) -> DataFrame:
    """Place, length and checksum of every document, computed from the files themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                reader, index = open_sequences(file["file"]), open_sequences(file["file"] + ".documents")
                position, begin, end, ids = -1, 0, 0, np.zeros(0, np.uint32)
                for number in range(index.num_record_batches):
                    rows = index.get_batch(number).to_pydict()
                    sums = []
                    for start, count in zip(rows["start"], rows["n_tokens"]):
                        check, at = 0, start
                        while at < start + count:
                            while at >= end:
                                position += 1
                                ids = reader.get_batch(position).column(0).flatten().to_numpy()
                                begin, end = end, end + len(ids)
                            upto = min(start + count, end)
                            check = zlib.crc32(ids[at - begin : upto - begin].astype("<u4"), check)
                            at = upto
                        sums.append(check)
                    starts = [file["first_token"] + s for s in rows["start"]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in (rows["doc_id"], starts, rows["n_tokens"], sums)],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = files.repartition(max(1, files.count()), "part")
    return map_batches(spread, run, "doc_id long, start long, n_tokens long, ids_crc32 long")
