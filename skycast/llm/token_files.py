"""Token ids of documents in compressed files that are read document by document.

A file holds one zstandard frame per document, each with its own checksum, in the
order of the documents. Two frames that decompressors skip follow: the documents'
ids, and last the seek table of the public zstd seekable format with each frame's
compressed size, size and checksum. A reader fetches the tail of a file, then only the
frames of the documents it wants.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast.llm.rows import read
from skycast.workspace import run_folder

SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Frames of a file: compressed size, size and checksum of each.
ENTRY = struct.Struct("<III")
WRITTEN = "part int, file string, n_docs long, n_tokens long"
FOUND = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _open(path: str):
    """The file system of a path or address, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class FrameWriter:
    """Writes documents' ids to one file."""

    def __init__(self, path: str, level: int = 3):
        import zstandard

        system, inner = _open(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(inner, compression=None)
        self.pack = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True).compress
        self.table, self.ids = bytearray(), bytearray()

    def add(self, doc_id: int | None, ids: bytes) -> None:
        import xxhash

        frame = self.pack(ids)
        self.out.write(frame)
        self.table += ENTRY.pack(len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF)
        self.ids += struct.pack("<?q", doc_id is not None, doc_id or 0)

    def close(self) -> None:
        n = len(self.table) // ENTRY.size
        self.out.write(struct.pack("<II", SKIPPABLE_IDS, len(self.ids)) + self.ids)
        self.out.write(struct.pack("<II", SKIPPABLE_TABLE, len(self.table) + 9) + self.table + struct.pack("<IBI", n, 0x80, SEEKABLE))
        self.out.close()


class FrameReader:
    """Reads single documents of a file; ``doc_ids`` lists them in order."""

    def __init__(self, path: str):
        import zstandard

        system, inner = _open(path)
        self.source, self.unpack = system.open_input_file(inner), zstandard.ZstdDecompressor().decompress
        size = self.source.size()
        n, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} doesn't end with a seek table")
        table = size - 9 - n * ENTRY.size
        self.frames, at = [], 0
        for packed, length, check in ENTRY.iter_unpack(self._at(table, n * ENTRY.size)):
            self.frames.append((at, packed, length, check))
            at += packed
        self.doc_ids = [x if there else None for there, x in struct.iter_unpack("<?q", self._at(at + 8, n * 9))]

    def _at(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def ids(self, k: int) -> bytes:
        """Ids of the k-th document, as little-endian unsigned 32-bit integers."""
        import xxhash

        start, packed, length, check = self.frames[k]
        ids = self.unpack(self._at(start, packed), max_output_size=length)
        if len(ids) != length or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != check:
            raise ValueError(f"document {self.doc_ids[k]} is damaged")
        return ids

    def close(self) -> None:
        self.source.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order, one file per
    partition; rows without an id come first, equal ids in any order, a NULL or empty
    text has only the end id. Returns the list of the files that count, in order, itself
    kept as a table in ``folder``: a task that runs again writes a new file, and only the
    file of the attempt that Spark took is listed.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        from skycast.llm.token_ids import text_ids

        part, encode, writer, docs, tokens = TaskContext.get().partitionId(), text_ids(tokenizer), None, 0, 0
        name = f"{folder}/ids/{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        for batch in batches:
            for doc_id, no_id, text in zip(batch["doc_id"], batch["no_id"], batch["text"]):
                writer = writer or FrameWriter(name)
                ids = encode.ids(text) + end
                writer.add(None if no_id else int(doc_id), ids)
                docs, tokens = docs + 1, tokens + len(ids) // 4
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [part], "file": [name], "n_docs": [docs], "n_tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # pandas would turn ids beside a NULL into floats, so it gets a number and a flag.
    ordered = ordered.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "text")
    ordered.mapInPandas(write, WRITTEN).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: its id, the number of ids before it, its
    own number of ids and their CRC-32."""
    rows = sorted(files.collect(), key=lambda r: r["part"])  # a row per file
    starts, total = [], 0
    for r in rows:
        starts.append((r["file"], total))
        total += r["n_tokens"]

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                reader, found = FrameReader(file), []
                for k, doc_id in enumerate(reader.doc_ids):
                    ids = reader.ids(k)
                    found.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                reader.close()
                out = pd.DataFrame([f[1:] for f in found], columns=["start", "n_tokens", "ids_crc32"])
                yield out.assign(doc_id=pd.array([f[0] for f in found], "Int64"))

    spark = files.sparkSession
    listed = spark.createDataFrame(starts, "file string, start long")
    return listed.repartition(max(1, len(starts))).mapInPandas(load, FOUND)


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` and read them back: position, length and
    checksum of each document's ids."""
    files = write_token_files(read(spark, folder, "documents"), run_folder(spark, "token-files"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(files)
