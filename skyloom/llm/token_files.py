"""Token files: token ids of documents in seekable zstandard files.

A file holds one zstandard frame for each document, in ascending doc_id order:
its ids as little-endian unsigned 32-bit integers, with the frame's own
checksum.  A skippable frame with the doc_ids follows (little-endian signed
64-bit), and at the end the seek table of the zstandard seekable format, which
lists the compressed size, the plain size and a checksum of every frame.  A
reader finds a document by its place and decompresses that frame alone.

Files are written under a temporary name and moved into place, so a task that
is run again replaces nothing half-written.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyloom._shipping import ship_by_value
from skyloom.operators.frontier import cut, ensure_checkpoint_dir
from skyloom.sources.tables import read_table

ship_by_value(__name__)

END_ID = 0
DOC_IDS_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CACHED_WORDS = 1_000_000
# White space other than the space and the line end, and punctuation before a comma or full stop.
OTHER_SPACE = re.compile("[\0\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
PUNCTUATION_RUN = re.compile(r"[,.](?<=[\W_][,.])")
DOCS_PER_FILE = 20_000


def encoder(tokenizer_json: str, known: dict[str, bytes]) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their packed ids, equal to the tokenizer's own encoding of the whole texts.

    Byte-level BPE vocabularies start a new word at every single space or line
    end between other characters, and at a comma or full stop after a letter or
    digit.  Texts are cut there and each distinct word is encoded once;
    ``known`` keeps the first ones seen, which are the frequent ones.  Texts
    with other white space, punctuation in a row or one of the vocabulary's
    special tokens, and all texts of other kinds of vocabularies, are encoded whole.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    kind = json.loads(tokenizer_json)
    special = [token["content"] for token in kind.get("added_tokens") or []]
    pre = kind.get("pre_tokenizer") or {}
    by_words = (pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
                and kind.get("normalizer") is None)

    def whole(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(texts: list[str]) -> list[bytes]:
        out, split = [b""] * len(texts), {}
        for i, text in enumerate(texts):
            if by_words and _even(text) and not any(token in text for token in special):
                split[i] = (text.replace(" ", "\0 ").replace("\n", "\0\n").replace(",", "\0,").replace(".", "\0.")
                                .split("\0"))
        seen = set(chain.from_iterable(split.values()))
        new = [word for word in seen if word not in known]
        found = dict(zip(new, whole(new)))
        if len(known) < CACHED_WORDS:
            known.update(found)
            found = known
        else:
            found |= {word: known[word] for word in seen if word in known}
        for i, words in split.items():
            out[i] = b"".join([found[word] for word in words])
        others = [i for i in range(len(texts)) if i not in split]
        for i, packed in zip(others, whole([texts[i] for i in others])):
            out[i] = packed
        return out

    return encode


def _even(text: str) -> bool:
    """Whether single spaces, line ends, commas and full stops alone decide where words start."""
    return not (text[:1].isspace() or text[-1:].isspace() or any(x in text for x in ("  ", " \n", "\n ", "\n\n"))
                or OTHER_SPACE.search(text) or PUNCTUATION_RUN.search(text))


def write_file(filesystem: pyarrow.fs.FileSystem, path: str, docs: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (doc_id, packed ids) pairs as one token file; returns its numbers of documents and ids."""
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    frames, doc_ids, total = [], [], 0
    own = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(own) as out:
        for doc_id, plain in docs:
            packed = compressor.compress(plain)
            out.write(packed)
            frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            doc_ids.append(doc_id)
            total += len(plain) // 4
        names = np.array(doc_ids, "<i8").tobytes()
        out.write(struct.pack("<II", DOC_IDS_MAGIC, len(names)) + names)
        frames.append((len(names) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(frames, "<u4").tobytes()
        out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + 9) + table
                  + struct.pack("<IBI", len(frames), 0x80, SEEKABLE_MAGIC))
    filesystem.move(own, path)
    return len(doc_ids), total


class TokenFile:
    """Reads single documents of a token file."""

    def __init__(self, filesystem: pyarrow.fs.FileSystem, path: str):
        self.file = filesystem.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        frames = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.ends = np.cumsum(frames[:, 0], dtype=np.int64)
        self.sizes, self.plain, self.sums = frames[:-1, 0], frames[:-1, 1], frames[:-1, 2]
        names = int(frames[-1, 0]) - 8
        self.doc_ids = np.frombuffer(self.file.read_at(names, int(self.ends[-1]) - names), "<i8")
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, place: int) -> np.ndarray:
        """Token ids of the document at ``place``; a damaged frame raises an error."""
        size = int(self.sizes[place])
        packed = self.file.read_at(size, int(self.ends[place]) - size)
        plain = self.decompressor.decompress(packed, max_output_size=int(self.plain[place]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.sums[place]:
            raise ValueError(f"frame {place} does not match its checksum")
        return np.frombuffer(plain, "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, files: int | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` to token files in ``folder``; returns (file, docs, tokens, start), one row a file.

    Files are numbered in ascending doc_id order and ``start`` counts the ids
    of all files before.  Null texts are empty and every document ends with
    ``END_ID``.  Repeated rows are written as often as they occur; rows without
    a doc_id could not be looked up and are left out.  ``folder`` is a path or
    URI that all executors reach.
    """
    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    files = files or max(1, -(-rows.count() // DOCS_PER_FILE))
    # the words are sent empty; a Python worker keeps its copy, so what one task has learnt serves the next
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        name = f"tokens-{TaskContext.get().partitionId():06d}.zst"
        count, total = write_file(filesystem, f"{root}/{name}", _encoded(batches, encoder(*shared.value)))
        yield pa.RecordBatch.from_pydict({"file": [name], "docs": [count], "tokens": [total]})

    written = cut(rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
                      .mapInArrow(write, "file string, docs long, tokens long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _encoded(batches: Iterator[pa.RecordBatch],
             encode: Callable[[list[str]], list[bytes]]) -> Iterator[tuple[int, bytes]]:
    """(doc_id, packed ids with the end id) of each row, a thousand texts at a time."""
    end = np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            for doc_id, packed in zip(part["doc_id"].to_pylist(),
                                      encode([t or "" for t in part["text"].to_pylist()])):
                yield doc_id, packed + end


def read_token_files(written: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files that ``write_token_files`` listed."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                tokens = TokenFile(filesystem, f"{root}/{name}")
                counts = tokens.plain.astype(np.int64) // 4
                sums = [zlib.crc32(tokens.ids(i)) for i in range(len(counts))]
                yield pa.RecordBatch.from_pydict({"doc_id": tokens.doc_ids.astype(np.int64),
                                                  "start": start + np.cumsum(counts) - counts,
                                                  "n_tokens": counts, "ids_crc32": np.array(sums, np.int64)})

    files = written.count()
    return (written.select("file", "start").repartitionByRange(max(1, files), "file")
                   .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document to token files in the shared folder and describe what a reader finds there."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    root = ensure_checkpoint_dir(spark)
    folder = f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/token-files-{uuid.uuid4().hex}"
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_json), folder)
