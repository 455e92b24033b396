"""Token ids of a document table in seekable binary files, and reading them back document by document.

A file holds consecutive documents in ascending ``doc_id`` order (NULL ids last) as independent zstandard frames:

* frame 0 is an Arrow stream with each document's ``doc_id`` and number of ids;
* every further frame holds the ids of whole documents as little-endian unsigned 16-bit integers (32-bit if an id
  needs it; the stream's metadata names the width);
* a skippable frame closes the file with a seek table: compressed size, size and checksum of every frame, then
  the number of frames and a fixed last word. This is the public zstandard seekable format.

A reader takes the table from the end of the file, then only the frames of the documents it wants.
Spark writes the files, so they can lie in any store that it reaches and a repeated task leaves no half file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from staffgrid.llm.ordering import shuffle_partitions, with_key_range
from staffgrid.llm.tokenization import encoded_texts

SEEK_TABLE_FRAME = 0x184D2A5E
LAST_WORD = 0x8F92EAB1
_LAST_BYTES = struct.pack("<I", LAST_WORD)

FRAME_IDS = 1 << 18
FILE_IDS = 1 << 23


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, frame_ids: int = FRAME_IDS,
                      file_ids: int = FILE_IDS) -> None:
    """Encode ``text`` of every row, append ``end_id`` to each document, and write the files to a new folder.

    A NULL text is empty: its document holds ``end_id`` alone. Repeated ``doc_id`` values are documents of their
    own, next to each other. Other columns are ignored; an empty table gives a folder without token files.
    """
    ranges = shuffle_partitions(docs)
    ordered = (with_key_range(docs.select("doc_id", "text"), "doc_id", ranges, "key_range")
               .repartitionById(ranges + 2, F.col("key_range"))
               .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), "text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part = None, 0
        for batch in batches:
            for row, ids, offsets in encoded_texts(batch.column("text"), tokenizer, end_id):
                doc_ids = batch.column("doc_id").slice(row, len(offsets) - 1)
                place = batch.column("key_range")[row].as_py()
                for k in range(len(offsets) - 1):
                    writer = writer or _FileWriter(place, part, frame_ids)
                    writer.add(doc_ids[k], ids[offsets[k]:offsets[k + 1]])
                    if writer.total >= file_ids:
                        yield writer.finish()
                        writer, part = None, part + 1
        if writer:
            yield writer.finish()

    # The text writer ends each row with a separator; here that is the last word of the seek table.
    (ordered.mapInArrow(encode, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", _LAST_BYTES.decode("latin-1")).text(path))


class _FileWriter:
    """Collects the documents of one file."""

    def __init__(self, key_range: int, part: int, frame_ids: int):
        self.place, self.frame_ids = f"{key_range},{part}", frame_ids
        self.doc_ids, self.counts, self.waiting, self.frames = [], [], [], []
        self.total = self.held = 0
        self.compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress

    def add(self, doc_id: pa.Scalar, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id.as_py())
        self.counts.append(len(ids))
        self.waiting.append(ids)
        self.total += len(ids)
        self.held += len(ids)
        if self.held >= self.frame_ids:
            self._close_frame()

    def _close_frame(self) -> None:
        ids = np.concatenate(self.waiting)
        width = 2 if ids.max(initial=0) < 1 << 16 else 4
        self.frames.append((width, len(self.waiting), self._frame(ids.astype(f"<u{width}").tobytes())))
        self.waiting, self.held = [], 0

    def _frame(self, raw: bytes) -> tuple[bytes, bytes]:
        packed = self.compress(raw)
        return packed, struct.pack("<III", len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF)

    def finish(self) -> pa.RecordBatch:
        if self.waiting:
            self._close_frame()
        table = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "ids": pa.array(self.counts, pa.int64())})
        table = table.replace_schema_metadata({
            "place": self.place, "widths": ",".join(str(w) for w, _, _ in self.frames),
            "documents": ",".join(str(n) for _, n, _ in self.frames)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        frames = [self._frame(sink.getvalue().to_pybytes()), *(frame for _, _, frame in self.frames)]
        entries = b"".join(entry for _, entry in frames)
        footer = struct.pack("<IB", len(frames), 0x80)
        head = struct.pack("<II", SEEK_TABLE_FRAME, len(entries) + len(footer) + len(_LAST_BYTES))
        content = b"".join(packed for packed, _ in frames) + head + entries + footer
        return pa.record_batch({"content": pa.array([content], pa.binary())})


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, content: bytes | memoryview):
        self.content = memoryview(content)
        count, flags, last = struct.unpack("<IBI", self.content[-9:])
        if last != LAST_WORD or flags != 0x80:
            raise ValueError("not a token file: its seek table is missing")
        entries = np.frombuffer(self.content[len(self.content) - 9 - 12 * count:-9], "<u4").reshape(count, 3)
        self.sizes, self.checks = entries[:, 1], entries[:, 2]
        self.begins = np.concatenate(([0], np.cumsum(entries[:, 0], dtype=np.int64)))
        table = pa.ipc.open_stream(self.frame(0)).read_all()
        about = {k.decode(): v.decode() for k, v in table.schema.metadata.items()}
        self.place = tuple(int(x) for x in about["place"].split(","))
        self.widths = [int(x) for x in about["widths"].split(",")]
        self.firsts = np.cumsum([0, *(int(x) for x in about["documents"].split(","))])
        self.doc_ids, self.counts = table.column("doc_id"), table.column("ids").to_numpy()

    def frame(self, k: int) -> bytes:
        """The content of one frame, checked against the table."""
        raw = zstandard.ZstdDecompressor().decompress(self.content[self.begins[k]:self.begins[k + 1]],
                                                      max_output_size=int(self.sizes[k]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.checks[k]:
            raise ValueError(f"frame {k} is damaged")
        return raw

    def documents(self, wanted: Sequence[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Positions in the file and ids of the documents, or of those with a wanted ``doc_id``. Frames without a
        wanted document stay compressed."""
        chosen = np.ones(len(self.counts), bool)
        if wanted is not None:
            chosen = np.isin(self.doc_ids.fill_null(-1).to_numpy(), list(wanted)) & ~np.asarray(self.doc_ids.is_null())
        for k, (a, b) in enumerate(zip(self.firsts, self.firsts[1:])):
            if chosen[a:b].any():
                ids = np.frombuffer(self.frame(k + 1), f"<u{self.widths[k]}").astype("<u4")
                ends = np.cumsum(self.counts[a:b])
                for i in np.flatnonzero(chosen[a:b]):
                    yield int(a + i), ids[ends[i] - self.counts[a + i]:ends[i]]


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents in the files: ``doc_id``, ``place`` (file order), ``position`` in the file, ``ids``."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                for position, ids in file.documents(doc_ids):
                    yield pa.record_batch({
                        "doc_id": file.doc_ids.slice(position, 1).combine_chunks(),
                        "place": pa.array([list(file.place)], pa.list_(pa.int32())),
                        "position": pa.array([position], pa.int32()), "ids": pa.array([ids.tolist()], pa.list_(pa.int64()))})

    return _files(spark, path).mapInArrow(read, "doc_id long, place array<int>, position int, ids array<long>")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers."""
    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                yield pa.record_batch({"place": pa.array([list(file.place)], pa.list_(pa.int32())),
                                       "file_ids": pa.array([int(file.counts.sum())])})

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                sums = np.array([zlib.crc32(ids.tobytes()) for _, ids in file.documents()], np.int64)
                yield pa.record_batch({
                    "doc_id": file.doc_ids.combine_chunks(),
                    "file_place": pa.array([list(file.place)] * len(sums), pa.list_(pa.int32())),
                    "start_in_file": pa.array(np.cumsum(file.counts) - file.counts),
                    "n_tokens": pa.array(file.counts), "ids_crc32": pa.array(sums)})

    files = _files(spark, path)
    # One row per file of some million ids, so that a single task can add them up.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    bases = (files.mapInArrow(totals, "place array<int>, file_ids long")
             .withColumn("base", F.coalesce(F.sum("file_ids").over(before), F.lit(0))))
    rows = files.mapInArrow(digests, "doc_id long, file_place array<int>, start_in_file long, n_tokens long, "
                                     "ids_crc32 long")
    return (rows.join(bases, rows["file_place"] == bases["place"])
            .select("doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"))
