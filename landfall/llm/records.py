"""Token ids as length-delimited binary records with an offset index.

A file holds one record per document: the payload's length (8 bytes), a masked
checksum of those bytes (4), the payload, and its masked checksum (4). The
payload is the document's id (8 bytes) and its token ids, 2 bytes each if the
vocabulary allows, else 4. All numbers are little-endian. Documents stand in
ascending order within and across files; the index, a table of its own, tells
where each record is, so that a reader can take them in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.scratch import written
from landfall.llm.words import encode_words, punctuated, slices
from landfall.sinks.store import run_folder

REMEMBERED_WORDS = 400_000
NO_DOC_ID = -(1 << 63)


def tokenizer_path(folder: str | None = None) -> str:
    """The 50,257-entry byte-level BPE in a folder of tokenizers (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Its split pattern starts a new token at every space before a visible
    character and where a run of letters ends, so what is cut there can be
    encoded piece by piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._words: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each whole text; a null has none."""
        return encode_words(texts, self._starts, self._words,
                            lambda new: self._lines([w for w, _ in new]), self.kind, REMEMBERED_WORDS)

    @staticmethod
    def _starts(data: np.ndarray) -> np.ndarray:
        """Spaces before a character that is visible for sure, and where letters end or start a line."""
        begins = data == 0x20
        # White space beyond ASCII starts with one of the last four bytes.
        blank = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
        begins[:-1] &= ~blank[data[1:]]
        begins[-1:] = False
        return begins | punctuated(data, ".,;:!?\n")

    def _lines(self, texts: list[str]) -> list[bytes]:
        """Packed ids of short texts, many in one call.

        A line feed between visible characters is a token of its own, so texts are
        cut there and their distinct lines encoded as one text. Lines with other
        white space or special tokens might join their neighbours and go alone.
        """
        joins = lambda line: line.split() == [line.removeprefix(" ")] and "<|" not in line
        cut = [t.split("\n") for t in texts]
        safe = [all(map(joins, lines)) for lines in cut]
        distinct = list({line for lines, fine in zip(cut, safe) if fine for line in lines})
        alone = [t for t, fine in zip(texts, safe) if not fine]
        together, *others = self.tokenizer.encode_batch_fast(["\n".join(distinct), *alone], add_special_tokens=False)
        ids = np.array(together.ids, self.kind)
        feed = np.array(self.tokenizer.encode("\n").ids, self.kind)
        ends = np.append(np.flatnonzero(ids == feed[0]), len(ids)).tolist()
        packed, size = ids.tobytes(), self.kind.itemsize
        coded = {line: packed[a * size:b * size]
                 for line, a, b in zip(distinct, [0, *(e + 1 for e in ends)], ends)}
        rest = iter(others)
        return [feed.tobytes().join([coded[line] for line in lines]) if fine
                else np.array(next(rest).ids, self.kind).tobytes() for lines, fine in zip(cut, safe)]


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def masked(data: bytes) -> int:
    """A crc32, rotated and shifted so that checksums of data with checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_frame(stream) -> bytes | None:
    """The next payload of a file, or None at its end; a damaged record raises ValueError."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked(body[:size]) != struct.unpack("<I", body[size:])[0]:
        raise ValueError("damaged record")
    return body[:size]


def write(docs: DataFrame, path: str, end_id: int = 0) -> DataFrame:
    """Write the ids of documents (doc_id, text), each closed by ``end_id``, and return the index.

    The index has a row per document: part and file, offset and length of its
    record, width of an id, doc_id and n_tokens. Null texts hold the end id only;
    null doc_ids come first. Each attempt of a task writes a file of its own, and
    the index names only those of attempts that Spark accepted.
    """
    folder = run_folder(docs.sparkSession, "records")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stream, at = TaskContext.get().partitionId(), None, 0
        coder = load(path)
        end = np.array([end_id], coder.kind).tobytes()
        for batch in slices(batches):
            if stream is None:
                store, base = pafs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                name = f"part-{part:06d}-{uuid.uuid4().hex}.rec"
                stream = store.open_output_stream(f"{base}/{name}")
            ids = batch.column("doc_id").fill_null(NO_DOC_ID).to_pylist()
            rows = []
            for doc_id, packed in zip(ids, coder.encode(batch.column("text"))):
                record = frame(struct.pack("<q", doc_id) + packed + end)
                stream.write(record)
                rows.append((at, len(record), len(packed) // coder.kind.itemsize + 1))
                at += len(record)
            offset, length, n = map(pa.array, zip(*rows))
            same = lambda x, kind: pa.array([x] * len(rows), kind)
            yield pa.RecordBatch.from_arrays(
                [same(part, pa.int32()), same(f"{folder}/{name}", pa.string()), offset, length,
                 same(coder.kind.itemsize, pa.int32()), batch.column("doc_id"), n],
                ["part", "file", "offset", "length", "width", "doc_id", "n_tokens"])
        if stream is not None:
            stream.close()

    # The text's hash splits the rows of a doc_id that many share.
    order = [F.col("doc_id"), F.xxhash64("text")]
    sorted_ = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(sorted_.mapInArrow(
        run, "part int, file string, offset long, length long, width int, doc_id long, n_tokens long"), "index")


def read(index: DataFrame) -> DataFrame:
    """Read whole files back: doc_id, ``start`` (ids in all records before) and packed 32-bit ids."""
    files = index.groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = written(files.select("file", "width", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            ids, starts, packed = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([None if i == NO_DOC_ID else i for i in ids], pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "start", "ids"])

        for batch in batches:
            for file in batch.to_pylist():
                store, name = pafs.FileSystem.from_uri(file["file"])
                start, rows, size = file["start"], [], 0
                with store.open_input_stream(name, buffer_size=1 << 20) as stream:
                    while (payload := read_frame(stream)) is not None:
                        ids = np.frombuffer(payload, f"<u{file['width']}", offset=8)
                        rows.append((struct.unpack_from("<q", payload)[0], start, ids.astype("<u4").tobytes()))
                        start, size = start + len(ids), size + 4 * len(ids)
                        if size > 8 << 20:
                            yield flush()
                            rows, size = [], 0
                if rows:
                    yield flush()

    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, ids binary")
