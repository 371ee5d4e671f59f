"""Token ids in seekable zstandard files.

Every document is one zstandard frame of little-endian unsigned 32-bit ids, so a
reader decompresses only the documents it asks for, and any zstandard tool can
unpack a file whole.  After the frames come two skippable frames: the document
ids in frame order, then the seek table of the public zstandard seekable format,
with sizes and a checksum (low half of XXH64) per frame.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.storage import new_name, open_store
from tripyard.session import new_shared_folder

SEEK_TABLE = 0x184D2A5E
DOCUMENT_IDS = 0x184D2A50
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NO_ID = -(1 << 63)
END_OF_DOCUMENT = struct.pack("<I", 0)

# Byte-level tokens never span the start of a white-space run, nor the place between a letter
# and a punctuation mark or between a line end and a letter, so text may be cut there.
_SPACE = "\\t-\\r \x85\xa0  -     　"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
CHUNK = re.compile(f"\\n(?=[{_LETTERS}])|[{_SPACE}]*(?:[{_LETTERS}]+(?=[{_SPACE}.,;:!?])|[^{_SPACE}]+)|[{_SPACE}]+")
CACHED_CHUNKS = 400_000
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 256

FILES = "part int, path string, n_docs bigint, n_tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class DocumentEncoder:
    """Encodes whole texts; each distinct word is tokenized once while it stays in a bounded cache.

    The name of a special token inside a text, such as the end-of-text mark, becomes that
    token, as the tokenizer does by itself.  With ``spell_out`` it becomes ordinary tokens,
    so that a text cannot forge one.
    """

    def __init__(self, tokenizer_file: str, spell_out: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = spell_out
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.cache: dict[str, bytes] = {}

    def _add(self, words: list[str]) -> None:
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.cache[word] = array("I", encoding.ids).tobytes()

    def _add_lines(self, words: list[str]) -> None:
        """Add words with at most one space before them, many as the lines of one text: each text has a cost of its own."""
        portions = [words[at : at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        encodings = self.tokenizer.encode_batch_fast(["\n".join(p) for p in portions], add_special_tokens=False)
        for portion, encoding in zip(portions, encodings):
            ids = np.array(encoding.ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.line_end)
            if len(ends) != len(portion) - 1:
                # Some line end went into a longer token, as before a special token.
                self._add(portion)
                continue
            raw, ends = ids.tobytes(), (4 * ends).tolist()
            self.cache.update(zip(portion, [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(raw)])]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text and the end-of-document id, as little-endian 32-bit integers."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [CHUNK.findall(text) for text in texts[at : at + TEXTS_AT_ONCE]]
            if len(self.cache) > CACHED_CHUNKS:
                self.cache.clear()
            found = [list(map(self.cache.get, chunks)) for chunks in split]
            missing = [[i for i, ids in enumerate(known) if ids is None] for known in found]
            lines, others = [], []
            for word in {chunks[i] for chunks, places in zip(split, missing) for i in places}:
                (others if word.removeprefix(" ")[:1].strip() == "" else lines).append(word)
            self._add_lines(lines)
            self._add(others)
            for chunks, known, places in zip(split, found, missing):
                for i in places:
                    known[i] = self.cache[chunks[i]]
                yield b"".join(known) + END_OF_DOCUMENT


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> DocumentEncoder:
    """The encoder of a file with the words it knows, kept by a Python process from task to task."""
    return DocumentEncoder(tokenizer_file)


def write_frames(out, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs as one file; returns the numbers of documents and ids."""
    compressor = zstandard.ZstdCompressor(level=3)
    doc_ids, entries, n_bytes = [], [], 0
    for doc_id, raw in documents:
        frame = compressor.compress(raw)
        out.write(frame)
        doc_ids.append(doc_id)
        entries.append(struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        n_bytes += len(raw)
    out.write(struct.pack("<II", DOCUMENT_IDS, 8 * len(doc_ids)) + np.array(doc_ids, dtype="<i8").tobytes())
    out.write(struct.pack("<II", SEEK_TABLE, 12 * len(entries) + 9) + b"".join(entries))
    out.write(struct.pack("<IBI", len(entries), HAS_CHECKSUMS, SEEKABLE))
    return len(entries), n_bytes // 4


def read_index(source) -> tuple[np.ndarray, np.ndarray]:
    """Document ids, and the (compressed size, size, checksum) of each frame, from a file's end."""
    size = source.size()
    n, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    table_at = size - 9 - 12 * n
    entries = np.frombuffer(source.read_at(12 * n, table_at), dtype="<u4").reshape(n, 3).astype(np.int64)
    return np.frombuffer(source.read_at(8 * n, table_at - 8 - 8 * n), dtype="<i8"), entries


def read_frames(source, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(doc_id, ids before it in the file, ids) of the wanted documents, or of all."""
    doc_ids, entries = read_index(source)
    ends = entries.cumsum(axis=0)
    decompressor = zstandard.ZstdDecompressor()
    for doc_id, (length, size, checksum), (end, raw_end, _) in zip(doc_ids.tolist(), entries.tolist(), ends.tolist()):
        if wanted is not None and doc_id not in wanted:
            continue
        raw = decompressor.decompress(source.read_at(length, end - length), max_output_size=size)
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"the frame of document {doc_id} is damaged")
        yield doc_id, (raw_end - size) // 4, raw


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Tokenize (doc_id, text) into files of ascending doc_id; returns one row per file.

    A NULL text is empty and gives the end id alone; a NULL doc_id sorts first;
    repeated rows are repeated documents.  An empty table writes no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (b for b in batches if b.num_rows)
        first = next(rows, None)
        if first is None:
            return
        encoder = load_encoder(tokenizer_file)

        def documents() -> Iterator[tuple[int, bytes]]:
            batch = first
            while batch is not None:
                ids = [NO_ID if i is None else i for i in batch.column(0).to_pylist()]
                yield from zip(ids, encoder.encode([t or "" for t in batch.column(1).to_pylist()]))
                batch = next(rows, None)

        part = TaskContext.get().partitionId()
        path = new_name(folder, part, ".zst")
        store, name = open_store(path)
        store.create_dir(os.path.dirname(name), recursive=True)
        with store.open_output_stream(name, compression=None) as out:
            n_docs, n_tokens = write_frames(out, documents())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}],
            pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Written once, so that the files named here are the ones that exist.
    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files back: for each document its place among all ids, its length and its checksum."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                store, name = open_store(path)
                with store.open_input_file(name) as source:
                    rows = [(i, before + at, len(raw) // 4, zlib.crc32(raw)) for i, at, raw in read_frames(source)]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if r[0] == NO_ID else r[0] for r in rows], dtype="Int64"),
                        "start": [r[1] for r in rows], "n_tokens": [r[2] for r in rows], "ids_crc32": [r[3] for r in rows],
                    }
                )

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInPandas(read, DOCUMENTS)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents into files and report each document as read back from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    files = write_token_files(docs, new_shared_folder(spark, "token-files"), default_tokenizer_file())
    return read_token_files(files)
