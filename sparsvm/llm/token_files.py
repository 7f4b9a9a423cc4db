"""Token files: compressed token ids with random access to single documents.

A file is a row of independent zstandard frames, closed by a seek table as the
public seekable format lays it down, so that any zstandard tool can unpack it:

- data frames, each with FRAME_TOKENS token ids (the last with fewer) as unsigned
  little-endian 16-bit integers, or 32-bit ones for larger vocabularies;
- one index frame: the ids' width in bytes, then for each document its doc_id and
  its number of tokens, all as little-endian 64-bit integers;
- a skippable frame with the seek table: compressed size, size and checksum (the low
  32 bits of XXH64) of every frame above, then the number of frames, a flag byte and a
  magic number.

A reader takes the table from the file's end, then the index frame, then only the
frames that hold the documents it wants.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import read_table
from sparsvm.llm.pieces import PieceTable, slices
from sparsvm.session import work_dir

FRAME_TOKENS = 1 << 18
# Numbers laid down by the seekable format: a skippable frame's magic number, the
# flag for checksums and the magic number that ends the file.
SKIPPABLE, HAS_CHECKSUMS, SEEKABLE = 0x184D2A5E, 0x80, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
# Characters that str.split() takes for white space and tokenizers do not.
SEPARATOR_CONTROLS = regex.compile(r"[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to an open binary file, one after the other, a frame at a time."""

    def __init__(self, file, token_bytes: int):
        self.file, self.dtype = file, np.dtype(f"<u{token_bytes}")
        self.packer = zstandard.ZstdCompressor(level=1)
        self.entries: list[tuple[int, int, int]] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.index: list[np.ndarray] = []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.file.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def write(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their ids, token counts and all their tokens.

        Fails when a token id needs more bytes than the file gives it.
        """
        if len(ids) and int(ids.max()) > np.iinfo(self.dtype).max:
            raise ValueError(f"token id {int(ids.max())} does not fit into {self.dtype.itemsize} bytes")
        self.index.append(np.column_stack([doc_ids, counts]).astype("<i8"))
        self.waiting.append(ids.astype(self.dtype))
        self.n_waiting += len(ids)
        if self.n_waiting >= FRAME_TOKENS:
            tokens = np.concatenate(self.waiting)
            whole = len(tokens) - len(tokens) % FRAME_TOKENS
            for i in range(0, whole, FRAME_TOKENS):
                self._frame(tokens[i : i + FRAME_TOKENS].tobytes())
            self.waiting, self.n_waiting = [tokens[whole:]], len(tokens) - whole

    def close(self) -> None:
        if self.n_waiting:
            self._frame(np.concatenate(self.waiting).tobytes())
        width = np.array([self.dtype.itemsize], "<i8").tobytes()
        self._frame(width + b"".join(x.tobytes() for x in self.index))
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads single documents, or all of them in turn, from an open seekable binary file."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, os.SEEK_END)
        file.seek(end - FOOTER.size)
        n, _, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("not a token file")
        file.seek(end - FOOTER.size - n * ENTRY.itemsize)
        self.entries = np.frombuffer(file.read(n * ENTRY.itemsize), ENTRY)
        packed = self.entries["packed"].astype(np.int64)
        self.at = np.cumsum(packed) - packed
        index = np.frombuffer(self._frame(n - 1), "<i8")
        self.dtype = np.dtype(f"<u{index[0]}")
        self.doc_ids, self.counts = index[1:].reshape(-1, 2).T
        self.starts = np.cumsum(self.counts) - self.counts
        self.held: tuple[int, np.ndarray] = (-1, np.zeros(0, self.dtype))

    def _frame(self, k: int) -> bytes:
        self.file.seek(int(self.at[k]))
        data = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.entries["packed"][k])))
        if _checksum(data) != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def tokens(self, row: int) -> np.ndarray:
        """The token ids of the document at a row of the index."""
        begin, end = int(self.starts[row]), int(self.starts[row] + self.counts[row])
        parts = [np.zeros(0, self.dtype)]
        for k in range(begin // FRAME_TOKENS, -(-end // FRAME_TOKENS) if end > begin else 0):
            if self.held[0] != k:
                self.held = k, np.frombuffer(self._frame(k), self.dtype)
            parts.append(self.held[1][max(0, begin - k * FRAME_TOKENS) : end - k * FRAME_TOKENS])
        return np.concatenate(parts)


@lru_cache(maxsize=2)
def _word_table(tokenizer: str) -> PieceTable:
    """Ids of white-space separated words, for tokenizers that drop white space."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    encoder.no_truncation()
    encoder.no_padding()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = encoder.encode(words, is_pretokenized=True, add_special_tokens=False)
        owners = np.array(found.word_ids, np.int64)
        return np.array(found.ids, np.int32), np.bincount(owners, minlength=len(words))

    return PieceTable(encode)


def _words(text: str | None) -> list[str]:
    if not text:
        return []
    return [w for w in WHITE_SPACE.split(text) if w] if SEPARATOR_CONTROLS.search(text) else text.split()


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, token_bytes: int = 2) -> DataFrame:
    """Encode texts and write token files whose order is that of doc_id.

    docs needs doc_id and text; further columns are ignored. A null text counts as
    empty, and every document ends with end_id. Rows with the same doc_id are separate
    documents, side by side. A null doc_id is an error, because the file's order rests
    on it. folder must be open to all executors and be a path or URI that pyarrow
    reads; tokenizer is the path of a tokenizer file whose splitting drops white space.
    token_bytes is 4 for vocabularies of more than 65,536 ids.

    Returns one row per file: path, first_id, n_docs, n_tokens. A file gets its name
    when it is complete, so a lost or repeated task leaves no broken file.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(tokenizer)
        fs, base = _open_folder(folder)
        name = f"{base}/{uuid.uuid4().hex}.tokens"
        writer, file, first, n_docs, n_tokens = None, None, None, 0, 0
        for batch, texts in slices(batches, "text"):
            if writer is None:
                fs.create_dir(base, recursive=True)
                file = fs.open_output_stream(f"{name}.part")
                writer, first = TokenFileWriter(file, token_bytes), batch.column("doc_id")[0].as_py()
            ids, counts = table.token_ids([_words(t) for t in texts])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            writer.write(batch.column("doc_id").to_numpy(), counts + 1, ids)
            n_docs, n_tokens = n_docs + len(texts), n_tokens + len(ids)
        if writer is not None:
            writer.close()
            file.close()
            fs.move(f"{name}.part", name)
            yield pa.RecordBatch.from_pylist([{"path": name, "first_id": first, "n_docs": n_docs, "n_tokens": n_tokens}])

    checked = F.coalesce(F.col("doc_id").cast("long"), F.raise_error(F.lit("a document without doc_id")).cast("long"))
    rows = docs.select(checked.alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return rows.mapInArrow(write, "path string, first_id long, n_docs long, n_tokens long")


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Read token files back: doc_id, start, n_tokens and ids_crc32, one row per document.

    files is what write_token_files returned, with the column start: the number of
    tokens in all files before. ids_crc32 is over the ids as 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _open_folder(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with fs.open_input_file(row["path"]) as file:
                reader = TokenFileReader(file)
                crcs = [zlib.crc32(reader.tokens(i).astype("<u4").tobytes()) for i in range(len(reader.counts))]
                columns = [reader.doc_ids, row["start"] + reader.starts, reader.counts, np.array(crcs, np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, sf_dir: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    folder = work_dir(spark, "token-files")
    written = write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer, end_id)
    # One row per file, so the list is short however large the corpus.
    files = sorted(written.collect(), key=lambda r: (r.first_id, r.path))
    starts = np.cumsum([0] + [r.n_tokens for r in files]).tolist()
    rows = [(r.path, start) for r, start in zip(files, starts)]
    listed = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)))
    return read_token_files(spark, listed, folder)
