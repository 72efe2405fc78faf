"""Token files in byte or bit planes, as a Spark data source.

A file holds the token ids of many documents end to end. Blocks of 65,536 ids are
transposed, so that the lowest byte (or bit) of every id lies together, then the next; each plane
is compressed with zstandard. High planes are nearly constant and shrink to almost nothing. An index at the
end of the file says where each block's planes lie and where each document begins, so
any range of ids is read without the blocks before it.

    write_tokens(encoded, path)                  # doc_id, token_ids
    read_tokens(spark, path, "doc_id", "start")  # only the columns asked for
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections import defaultdict
from dataclasses import asdict, dataclass
from itertools import chain, count, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from tradelens.llm.common import by_length
from tradelens.session import local_path

BLOCK = 1 << 16
MAGIC = b"idplane1"
MANIFEST = "manifest.json"
COLUMNS = {"doc_id": "long", "start": "long", "n_tokens": "long", "token_ids": "array<int>", "ids_crc32": "long"}
READ_IDS = 16 * BLOCK

# White space as the split patterns of byte-level tokenizers know it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LATIN = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u024f"
WORDS = re.compile(f"[{SPACE}]*(?:[{LATIN}]+(?=[!-@\\[-`{{-~])|[^{SPACE}]+)|[{SPACE}]+")
MAX_CHARS = 3_000_000
BATCH_CHARS = 2_000_000


class WordCache:
    """Encodes texts with a ``tokenizers`` tokenizer, each distinct word once.

    A byte-level tokenizer always splits before white space that follows other text, and between a letter
    and a mark that follows it, so the ids of such words, joined, are the ids of the text.
    Words are numbered as they come; ``ids`` holds their ids end to end and ``sizes`` how many each has.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: defaultdict[str, int] = defaultdict()
        self.chars = 0
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str], end_id: int) -> pa.ListArray:
        """Ids of each text and ``end_id`` after them."""
        split = [WORDS.findall(text) for text in texts]
        ends = np.cumsum([len(words) + 1 for words in split])
        before = len(self.known)
        self.known.default_factory = count(before).__next__
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, ends[-1] - len(texts))
        del split
        new = list(islice(self.known, before, None))
        sizes, ids = [self.sizes], [self.ids]
        for at in range(0, len(new), 10_000):  # what the tokenizer returns is far larger than the ids in it
            encoded = self.tokenizer.encode_batch_fast(new[at:at + 10_000], add_special_tokens=False)
            sizes.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(map(attrgetter("ids"), encoded)), np.int32, sizes[-1].sum()))
        sizes, ids = np.concatenate([*sizes, [1]]), np.concatenate([*ids, np.array([end_id], np.int32)])
        order = np.full(ends[-1], len(self.known))  # the word after the last is the end id
        order[np.delete(np.arange(len(order)), ends - 1)] = numbers
        self._keep(new, before, ids, sizes)
        return joined_lists(ids, sizes, order, ends)

    def _keep(self, new: list[str], before: int, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the first of the new words, as far as there is room: common words come early."""
        chars = self.chars + np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        kept = int(np.searchsorted(chars, MAX_CHARS, "right"))
        for _ in range(len(new) - kept):
            self.known.popitem()
        self.chars = int(chars[kept - 1]) if kept else self.chars
        self.sizes = sizes[:before + kept]
        self.ids = ids[:self.sizes.sum()]


_caches: dict[str, WordCache] = {}


def _cache(definition: str) -> WordCache:
    """One cache per Python worker and tokenizer, so that all its tasks share the words."""
    if definition not in _caches:
        _caches.clear()
        _caches[definition] = WordCache(definition)
    return _caches[definition]


def joined_lists(flat: np.ndarray, sizes: np.ndarray, order: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Lists that lie end to end in ``flat``, put in ``order`` and cut after each of the positions ``ends`` of that order."""
    taken = sizes[order]
    stops = np.cumsum(taken)
    shift = (np.cumsum(sizes) - sizes)[order] - (stops - taken)
    values = flat[np.arange(stops[-1]) + np.repeat(shift, taken)]
    return pa.ListArray.from_arrays(pa.array(np.append(0, stops[ends - 1]), pa.int32()), pa.array(values))


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """doc_id and token_ids of every whole text, ``end_id`` last.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file with a byte-level model; its text, whose
    size the file fixes, is sent to every executor. A null or empty text has only the end id.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        cache = _cache(definition.value)
        for batch in batches:
            for part in by_length(batch, 1, BATCH_CHARS):
                ids = cache.encode([text or "" for text in part.column(1).to_pylist()], end_id)
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "token_ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        run, "doc_id long, token_ids array<int>")


def to_planes(ids: np.ndarray, planes: str) -> list[bytes]:
    """The ids' bytes (4 planes) or bits (32 planes), lowest first."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == "bit":
        octets = np.packbits(np.unpackbits(octets, axis=1, bitorder="little"), axis=0)
    return [octets[:, i].tobytes() for i in range(octets.shape[1])]


def from_planes(parts: list[bytes], count: int) -> np.ndarray:
    """The ids that ``to_planes`` took apart."""
    octets = np.stack([np.frombuffer(part, np.uint8) for part in parts], axis=1)
    if len(parts) == 32:
        octets = np.packbits(np.unpackbits(octets, axis=0, count=count), axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


def _table(columns: dict) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes one token file; holds one block of ids and the index."""

    def __init__(self, sink, planes: str = "byte", level: int = 3):
        self.sink, self.planes = sink, planes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.waiting, self.n_waiting = [], 0
        self.sizes, self.doc_ids, self.counts = [], [], []
        sink.write(MAGIC)

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        self.doc_ids.append(doc_ids)
        self.counts.append(np.diff(token_ids.offsets.to_numpy()))
        self.waiting.append(token_ids.flatten().to_numpy())
        self.n_waiting += len(self.waiting[-1])
        if self.n_waiting >= BLOCK:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK
            for at in range(0, whole, BLOCK):
                self._block(ids[at:at + BLOCK])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        parts = [self.compressor.compress(plane) for plane in to_planes(ids, self.planes)]
        self.sizes.append([len(part) for part in parts])
        self.sink.write(b"".join(parts))

    def close(self) -> tuple[int, int]:
        """Write what waits and the index; returns the file's numbers of documents and ids."""
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        counts = np.concatenate([*self.counts, np.zeros(0, np.int64)]).astype(np.int64)
        tables = [_table({"sizes": pa.array(self.sizes, pa.list_(pa.int32()))}),
                  _table({"doc_id": pa.concat_arrays([*self.doc_ids, pa.array([], pa.int64())]), "n_tokens": counts})]
        self.sink.write(b"".join(tables))
        self.sink.write(np.array([len(t) for t in tables], "<u8").tobytes() + MAGIC)
        self.sink.close()
        return len(counts), int(counts.sum())


class TokenFile:
    """Reads one token file; only blocks that hold the wanted ids are decompressed."""

    def __init__(self, source):
        self.source = source
        end = source.size() - 24
        tail = source.read_at(24, end)
        if tail[16:] != MAGIC:
            raise ValueError("not a complete token file")
        blocks, docs = np.frombuffer(tail[:16], "<u8").astype(int)
        table = lambda size, at: pa.ipc.open_stream(source.read_at(size, at)).read_all()
        self.sizes = np.array(table(blocks, end - docs - blocks)["sizes"].to_pylist(), dtype=np.int64)
        index = table(docs, end - docs)
        self.doc_ids, self.counts = index["doc_id"].combine_chunks(), index["n_tokens"].to_numpy()
        self.starts = np.cumsum(self.counts) - self.counts
        lengths = self.sizes.sum(axis=1) if len(self.sizes) else self.sizes
        self.offsets = len(MAGIC) + np.cumsum(lengths) - lengths
        self.total = int(self.counts.sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop`` of this file."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        found = np.concatenate([self._block(number) for number in range(first, last + 1)])
        return found[start - first * BLOCK:stop - first * BLOCK]

    def _block(self, number: int) -> np.ndarray:
        sizes, expand = self.sizes[number], zstandard.ZstdDecompressor().decompress
        data = self.source.read_at(int(sizes.sum()), int(self.offsets[number]))
        ends = np.cumsum(sizes)
        return from_planes([expand(data[end - size:end]) for size, end in zip(sizes, ends)],
                           min(BLOCK, self.total - number * BLOCK))


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path and not path.startswith("file:") else (
        fs.LocalFileSystem(), local_path(path))


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    documents: int
    tokens: int


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, planes: str):
        self.path, self.planes = path, planes

    def write(self, iterator):
        """One file for each task. Its name is new for each attempt; only files that the manifest lists count."""
        system, folder = _open_folder(self.path)
        system.create_dir(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.ids"
        file = TokenFileWriter(system.open_output_stream(f"{folder}/{name}"), self.planes)
        for batch in iterator:
            file.add(batch.column("doc_id"), batch.column("token_ids"))
        return WrittenFile(name, *file.close())

    def commit(self, messages):
        """List the files of successful tasks in order, each with the number of ids before it."""
        system, folder = _open_folder(self.path)
        files, start = [], 0
        for message in sorted(filter(None, messages), key=lambda m: m.name):
            files.append({**asdict(message), "start": start})
            start += message.tokens
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps(files).encode())


class _Part(InputPartition):
    def __init__(self, name: str, start: int):
        self.name, self.start = name, start


class _Reader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns

    def partitions(self):
        system, folder = _open_folder(self.path)
        with system.open_input_stream(f"{folder}/{MANIFEST}") as file:
            return [_Part(f["name"], f["start"]) for f in json.loads(file.read()) if f["documents"]] or [_Part("", 0)]

    def read(self, partition):
        if not partition.name:
            return
        system, folder = _open_folder(self.path)
        file = TokenFile(system.open_input_file(f"{folder}/{partition.name}"))
        ends = file.starts + file.counts
        at, ids = 0, None
        while at < len(ends):
            stop = max(at + 1, int(np.searchsorted(ends, file.starts[at] + READ_IDS, "right")))
            base = int(file.starts[at])
            if {"token_ids", "ids_crc32"} & set(self.columns):
                ids = file.ids(base, int(ends[stop - 1]))
            yield self._batch(file, ids, at, stop, base, partition.start)
            at = stop

    def _batch(self, file, ids, at, stop, base, before):
        starts, counts = file.starts[at:stop], file.counts[at:stop]
        make = {
            "doc_id": lambda: file.doc_ids.slice(at, stop - at),
            "start": lambda: pa.array(starts + before),
            "n_tokens": lambda: pa.array(counts),
            "token_ids": lambda: pa.ListArray.from_arrays(
                pa.array(np.append(starts - base, len(ids)), pa.int32()), pa.array(ids.view("<i4"))),
            "ids_crc32": lambda: pa.array([zlib.crc32(ids[s:s + n]) for s, n in zip(starts - base, counts)], pa.int64()),
        }
        return pa.RecordBatch.from_arrays([make[c]() for c in self.columns], self.columns)


class TokenPlanes(DataSource):
    """``format("token_planes")``: option ``planes`` is byte (default) or bit."""

    @classmethod
    def name(cls):
        return "token_planes"

    def schema(self):
        return ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())

    def writer(self, schema, overwrite):
        return _Writer(self.options["path"], self.options.get("planes", "byte"))

    def reader(self, schema):
        return _Reader(self.options["path"], schema.names)


def in_id_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` range-sorted by id, rows without one first, rows that share one by their text's hash."""
    order = [F.col(id_col).asc_nulls_first(), F.xxhash64(text_col).asc()]
    return docs.select(id_col, text_col).repartitionByRange(*order).sortWithinPartitions(*order)


def write_tokens(encoded: DataFrame, path: str, planes: str = "byte") -> None:
    """Write doc_id and token_ids, in the order of ``encoded``, as token files into the new folder ``path``.

    Extra columns are left out. An empty table gives a folder without documents.
    """
    encoded.sparkSession.dataSource.register(TokenPlanes)
    (encoded.select("doc_id", "token_ids").write.format("token_planes").option("planes", planes)
     .mode("append").save(path))


def read_tokens(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Documents of a folder of token files; ``columns`` are among ``COLUMNS``, all if none is named.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken over the ids as
    little-endian 32-bit integers. Ids are decompressed only for the columns that need them.
    """
    spark.dataSource.register(TokenPlanes)
    wanted = ", ".join(f"{name} {COLUMNS[name]}" for name in columns or COLUMNS)
    return spark.read.format("token_planes").schema(wanted).load(path)
