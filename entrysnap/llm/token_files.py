"""Token ids in Arrow files of equal-length sequences.

Documents are put in ascending order of id, and each task writes its range as
one pair of Arrow IPC files:

* ``<name>.arrow``: one row per sequence, ``ids`` and ``mask`` as fixed-size
  lists, so that sequence ``i`` lies at a computable place and is read without
  a copy. The mask is false on the padding that fills a file's last sequence.
* ``<name>.documents.arrow``: where each document starts in the file and how many
  ids it has.

A manifest lists the files of successful task attempts with the number of ids
before each; files of failed or repeated attempts are in no manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrysnap.llm.storage import documents, saved
from entrysnap.llm.tokens import END_ID, ids_crc32, text_encoder, tokenizer_json
from entrysnap.sources.checkpoints import job_folder

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch: what a writer holds in memory.
BATCH_SEQUENCES = 256

MANIFEST = "part long, path string, n_documents long, n_ids long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Writes documents one after the other into a pair of files."""

    def __init__(self, uri: str, dtype: np.dtype, length: int = SEQUENCE_LENGTH):
        self.files, path = file_system(uri)
        self.length, self.dtype = length, dtype
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out = self.files.open_output_stream(f"{path}.arrow")
        self.sequences = pa.ipc.new_file(self.out, self.schema)
        self.index_out = self.files.open_output_stream(f"{path}.documents.arrow")
        self.index = pa.ipc.new_file(self.index_out, DOCUMENTS)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.n_documents = 0
        self.entries: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.entries.append((doc_id, self.n_ids, len(ids)))
        self.waiting.append(ids)
        self.n_ids += len(ids)
        self.n_waiting += len(ids)
        self.n_documents += 1
        if full := self.n_waiting // (BATCH_SEQUENCES * self.length):
            self._write(full * BATCH_SEQUENCES)
        if len(self.entries) >= 100_000:
            self._write_index()

    def _write(self, n: int) -> None:
        """Writes ``n`` sequences; only a file's last batch may be short."""
        ids = np.concatenate([*self.waiting, np.zeros(0, self.dtype)])
        for at in range(0, n, BATCH_SEQUENCES):
            some = ids[at * self.length:min(n, at + BATCH_SEQUENCES) * self.length]
            rows = -(-len(some) // self.length)
            flat = np.zeros(rows * self.length, self.dtype)
            flat[:len(some)] = some
            mask = np.arange(len(flat)) < len(some)
            self.sequences.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (flat, mask)], schema=self.schema))
        rest = ids[n * self.length:].copy()
        self.waiting, self.n_waiting = [rest], len(rest)

    def _write_index(self) -> None:
        columns = list(zip(*self.entries)) or [[], [], []]
        self.index.write_batch(pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=DOCUMENTS))
        self.entries = []

    def close(self) -> None:
        self._write(-(-self.n_waiting // self.length))
        self._write_index()
        for x in (self.sequences, self.out, self.index, self.index_out):
            x.close()


class TokenFile:
    """Random access to the sequences and documents of a pair of files."""

    def __init__(self, uri: str):
        files, path = file_system(uri)
        local = isinstance(files, fs.LocalFileSystem)
        open_file = pa.memory_map if local else files.open_input_file
        self.reader = pa.ipc.open_file(open_file(f"{path}.arrow"))
        self.index = pa.ipc.open_file(open_file(f"{path}.documents.arrow"))
        self.length = self.reader.schema.field("ids").type.list_size

    def _flat(self, batch: int, column: str) -> pa.Array:
        return self.reader.get_batch(batch).column(column).flatten()

    def sequence(self, i: int) -> np.ndarray:
        """The ids of sequence ``i``, padding included."""
        batch, row = divmod(i, BATCH_SEQUENCES)
        return self._flat(batch, "ids").slice(row * self.length, self.length).to_numpy()

    def mask(self, i: int) -> np.ndarray:
        """True where sequence ``i`` has an id of a document."""
        batch, row = divmod(i, BATCH_SEQUENCES)
        return self._flat(batch, "mask").slice(row * self.length, self.length).to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[int | None, int, list[np.ndarray]]]:
        """Each document's id, its start in the file and its ids in pieces."""
        size = BATCH_SEQUENCES * self.length
        at, ids = -1, None
        for k in range(self.index.num_record_batches):
            entries = self.index.get_batch(k)
            for doc_id, start, n in zip(*(entries.column(c).to_pylist() for c in range(3))):
                pieces, end = [], start + n
                while start < end:
                    if start // size != at:
                        at = start // size
                        ids = self._flat(at, "ids").to_numpy()
                    low = start - at * size
                    pieces.append(ids[low:low + end - start])
                    start += len(pieces[-1])
                yield doc_id, end - n, pieces


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Writes the ids of all ``docs`` (``doc_id``, ``text``) below ``folder``, a
    URI that every executor reaches, and returns the manifest.

    Each document is its text's ids and the end id. A null text counts as empty, a
    null id comes first, and rows with one id stand next to each other.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        end = np.array([END_ID], encoder.dtype)
        uri = f"{folder}/{uuid.uuid4().hex}"
        out = None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out = out or TokenFileWriter(uri, encoder.dtype, length)
                out.add(doc_id, np.concatenate([encoder.encode(text.as_py()), end]))
        if out:
            out.close()
            part = TaskContext.get().partitionId()
            yield pa.record_batch([[part], [uri], [out.n_documents], [out.n_ids]],
                                  names=["part", "path", "n_documents", "n_ids"])

    first, _ = file_system(folder)
    first.create_dir(file_system(folder)[1], recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("ids_before", F.coalesce(before, F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document in the files: ``start`` counts the ids of all documents
    before it, ``ids_crc32`` is taken over its ids as they are in the file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, start, pieces in TokenFile(uri).documents():
                    crc = 0
                    for ids in pieces:
                        crc = ids_crc32(ids, crc)
                    rows.append((doc_id, before + start, sum(map(len, pieces)), crc))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # The manifest is a few rows, so Spark would read all files in one task if not told their number.
    spread = manifest.select("path", "ids_before").repartition(max(manifest.count(), 1))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_index(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes every document's token ids to Arrow files and lists them as read back."""
    out = job_folder(spark, "token-files")
    files = write_token_files(documents(spark, folder), out, tokenizer_json(tokenizer_path))
    return read_token_files(files)
