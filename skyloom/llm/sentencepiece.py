"""Encoding with a SentencePiece BPE vocabulary, and decoding back to text.

A batch's distinct words are joined to one text and indexed by a suffix array.
Every piece of the vocabulary is looked up there by binary search, which gives
all its occurrences at once.  Each occurrence is an edge from its first to its
last character; sorted by position, the edges are relaxed from left to right.
An edge holds when its piece stays apart from the piece before it under the
vocabulary's merge order, which leaves exactly one path: the BPE encoding.

Characters outside the vocabulary become their UTF-8 bytes, so decoding gives
the text back.  (A text's own U+2581 characters decode as spaces, because that
character stands for the space in the vocabulary.)
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyloom._shipping import ship_by_value
from skyloom.sources.tables import read_table

ship_by_value(__name__)

SPACE = "▁"
WORDS = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
LETTERS, OTHERS = r"[^\W\d_²³¹]", r"[\W\d_²³¹]"
# Letters apart from all else, for vocabularies whose pieces never mix the two.
LETTER_RUNS = rf"{SPACE}*{LETTERS}+|{SPACE}*(?:(?!{SPACE}){OTHERS})+|{SPACE}+"
CACHED_SEGMENTS = 600_000
CACHED_PAIRS = 600_000
INDEX_CHARS = 250_000
BATCH_TEXTS = 500
UNSET, START, OUTSIDE = -3, -2, -1


@dataclass
class Vocabulary:
    """Pieces of a BPE vocabulary with their merge scores (higher merges first)."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spelled: list[bytes]
    segment: str = WORDS
    edges: dict[str, tuple] = field(default_factory=dict)

    def build(self) -> Vocabulary:
        """Find how each piece grows from its characters; pieces that no merges reach are never used."""
        for piece in self.ids:
            grown = self._grow(piece)
            if grown:
                self.edges[piece] = grown
        return self

    def _grow(self, piece: str) -> tuple | None:
        """What stands at the piece's left and right end while it is merged, each with the score that ends it."""
        parts, left, right = list(piece), [], []
        if any(c not in self.ids for c in parts):
            return None
        while len(parts) > 1:
            joined = [(self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, at = max(joined)
            if score == -np.inf:
                return None
            if at == 0:
                left.append((parts[0], score))
            if 1 - at == len(parts) - 1:
                right.append((parts[-1], score))
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return [*left, (piece, -np.inf)], [*right, (piece, -np.inf)]

    def apart(self, first: str, second: str) -> bool:
        """Whether the two pieces, side by side, are left as they are by the merges."""
        for a, a_ends in self.edges[first][1]:
            for b, b_ends in self.edges[second][0]:
                score = self.scores.get(a + b)
                if score is not None and score > a_ends and score >= b_ends:
                    return False
        return True


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback that keeps texts as they are but for a leading space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    kept = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                           or model.is_unused(i))]
    pieces = {model.id_to_piece(i): i for i in kept}
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("pieces that span several words are not supported")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    spelled = [b""] * size
    for piece, i in pieces.items():
        spelled[i] = piece.replace(SPACE, " ").encode()
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    mixed = re.compile(rf"{LETTERS}{OTHERS}|(?!{SPACE}){OTHERS}{LETTERS}")
    segment = WORDS if any(mixed.search(p) for p in pieces) else LETTER_RUNS
    return Vocabulary(pieces, {p: model.get_score(i) for p, i in pieces.items()}, byte_ids, spelled, segment).build()


class Encoder:
    """Encodes texts batch by batch.

    ``known`` keeps the encodings of words seen lately and ``held`` which pieces
    stay apart; both are bounded and may be handed from one encoder to the next.
    """

    def __init__(self, vocabulary: Vocabulary, known: dict[str, tuple], held: dict[int, bool]):
        self.vocabulary = vocabulary
        self.pieces = [p for p in vocabulary.edges]
        self.depth = -(-max(map(len, self.pieces)) // 4)
        letters = sorted({c for p in self.pieces for c in p})
        self.codes = np.ones(0x110000, np.uint16)
        self.codes[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        self.codes[0] = 0
        self.low, self.high = (self._keys(fill) for fill in (0, 0xFFFF))
        self.lengths = np.array([len(p) for p in self.pieces])
        self.known, self.held = known, held
        self.segments = re.compile(vocabulary.segment).findall

    def _keys(self, fill: int) -> list[np.ndarray]:
        table = np.full((len(self.pieces), self.depth * 4), fill, np.uint64)
        for row, piece in zip(table, self.pieces):
            row[:len(piece)] = self.codes[[ord(c) for c in piece]]
        return _packed(table)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        split = [self.segments(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        waiting, size, new = [], 0, {}
        for segment in set(chain.from_iterable(split)):
            if segment in self.known:
                continue
            waiting.append(segment)
            size += len(segment) + 1
            if size >= INDEX_CHARS:
                new |= self._learn(waiting)
                waiting, size = [], 0
        if waiting:
            new |= self._learn(waiting)
        if len(self.known) < CACHED_SEGMENTS:  # the first words seen are the frequent ones
            self.known.update(new)
            new = self.known
        else:
            new = {s: self.known[s] for s in set(chain.from_iterable(split)) if s in self.known} | new
        return [np.fromiter(chain.from_iterable([new[s] for s in segments]), np.int32) for segments in split]

    def _learn(self, segments: list[str]) -> dict[str, tuple]:
        text = "\0".join(s.replace("\0", "\U0010FFFF") for s in segments) + "\0"
        chars = self.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        starts, piece = self._edges(chars)
        last = [UNSET] * (len(chars) + 1)
        first = np.append(0, np.flatnonzero(chars == 0)[:-1] + 1).tolist()
        for at in first:
            last[at] = START
        came = [0] * (len(chars) + 1)
        pieces, held, outside = self.pieces, self.held, len(self.pieces)
        if len(held) > CACHED_PAIRS:
            held.clear()
        ends = starts + np.append(self.lengths, 1)[piece]
        for at, end, p in zip(starts.tolist(), ends.tolist(), piece.tolist()):
            before = last[at]
            if before == UNSET or last[end] != UNSET:
                continue
            if p == outside:
                p = OUTSIDE
            elif before >= 0:
                pair = before << 16 | p
                if pair not in held:
                    held[pair] = self.vocabulary.apart(pieces[before], pieces[p])
                if not held[pair]:
                    continue
            last[end] = p
            came[end] = at
        ids, learnt = [self.vocabulary.ids[p] for p in pieces], {}
        for segment, begin in zip(segments, first):
            end, out = begin + len(segment), []
            while end > begin:
                if last[end] == OUTSIDE:
                    out.extend(self.vocabulary.byte_ids[b] for b in reversed(segment[end - begin - 1].encode()))
                else:
                    out.append(ids[last[end]])
                end = came[end]
            learnt[segment] = tuple(reversed(out))
        return learnt

    def _edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece number of every occurrence, by position; characters outside the vocabulary come last."""
        padded = np.append(chars, np.zeros(self.depth * 4, np.uint16)).astype(np.uint64)
        four = padded[:-3] << 48 | padded[1:-2] << 32 | padded[2:-1] << 16 | padded[3:]
        words = [four[4 * k:4 * k + len(chars)] for k in range(self.depth)]
        order = np.lexsort(words[::-1])
        words = [w[order] for w in words]
        begin, end = _place(words, self.low, False), _place(words, self.high, True)
        count = end - begin
        rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
        outside = np.flatnonzero(chars == 1)
        starts = np.append(order[rank], outside)
        piece = np.append(np.repeat(np.arange(len(count)), count), np.full(len(outside), len(count)))
        by_position = np.argsort(starts, kind="stable")
        return starts[by_position], piece[by_position]


def _packed(table: np.ndarray) -> list[np.ndarray]:
    return [table[:, k] << 48 | table[:, k + 1] << 32 | table[:, k + 2] << 16 | table[:, k + 3]
            for k in range(0, table.shape[1], 4)]


def _place(words: list[np.ndarray], keys: list[np.ndarray], after: bool) -> np.ndarray:
    """First place in the sorted suffixes that is not before (``after``: beyond) each key, by binary search."""
    low, high = np.zeros(len(keys[0]), np.int64), np.full(len(keys[0]), len(words[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        before = np.full(len(low), after)
        for word, key in zip(reversed(words), reversed(keys)):
            found = word[middle]
            before = (found < key) | ((found == key) & before)
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text that a list of piece ids spells."""
    spelled = vocabulary.spelled
    return b"".join([spelled[i] for i in ids.tolist()])[1:].decode(errors="replace")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, n_tokens, restored) per row; ``restored`` tells whether decoding gives the text back.

    Null and empty texts have no ids.
    """
    vocabulary = read_vocabulary(model_file or default_model())
    # sent empty; a Python worker keeps its copy, so what one task has learnt serves the next
    learnt = docs.sparkSession.sparkContext.broadcast(({}, {}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, *learnt.value)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = part["text"].to_pylist()
                ids = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                restored = [decode(vocabulary, x) == (text or "") for x, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids)), np.diff(ends), restored],
                    ["doc_id", "ids", "n_tokens", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_tokens int, restored boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_documents(read_table(spark, data_dir, "documents"))
