"""Fill-in-the-middle examples: texts cut in three whose middle part is moved to the end.

A model that reads such examples learns to write what belongs between two given
parts.  Marks stand before the prefix, the suffix and the middle.

The parts are moved for a whole batch at once.  Its texts lie end to end as
bytes; where a part begins, a difference array notes how its displacement differs
from that of the part before.  The running sum is the displacement of every
single byte, and one scatter writes all outputs.  Restoring reads the marks of an
output, builds the same kind of array and gathers the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyloom._shipping import ship_by_value
from skyloom.sources.tables import read_table

ship_by_value(__name__)

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = "<[PSM]>"
MARK_SIZE = 3
FILLED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
BATCH_BYTES = 4_000_000


def byte_places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """New place of each of ``size`` bytes when the parts that begin at ``starts`` (ascending) move to ``targets``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(targets - starts, prepend=0))
    return np.arange(size) + np.cumsum(change[:-1])


def _laid_out(n_prefix: np.ndarray, n_suffix: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where prefix, middle and suffix begin in their output, each behind its mark."""
    suffix_first = form == "spm"
    mark = np.where(form == "plain", 0, MARK_SIZE)
    prefix = mark + np.where(suffix_first, n_suffix + mark, 0)
    suffix = mark + np.where(suffix_first, 0, n_prefix + mark)
    return prefix, n_prefix + n_suffix + 3 * mark, suffix


def rearranged(data: np.ndarray, ends: np.ndarray, form: np.ndarray, n_prefix: np.ndarray,
               n_middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of the texts that lie end to end in ``data``, as (bytes, ends).

    ``n_prefix`` and ``n_middle`` count code points; plain texts have neither part.
    """
    begins = np.concatenate([[0], ends[:-1]])
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(points, begins)
    cut_1, cut_2 = points[first + n_prefix], points[first + n_prefix + n_middle]
    sizes = ends - begins + np.where(form == "plain", 0, 3 * MARK_SIZE)
    out_ends = np.cumsum(sizes)
    out_begins = out_ends - sizes
    places = [out_begins + at for at in _laid_out(cut_1 - begins, ends - cut_2, form)]
    out = np.empty(int(sizes.sum()), np.uint8)
    starts, targets = np.stack([begins, cut_1, cut_2], 1).ravel(), np.stack(places, 1).ravel()
    out[byte_places(starts, targets, len(data))] = data
    marked = form != "plain"
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places):
        for i, byte in enumerate(mark):
            out[place[marked] - MARK_SIZE + i] = byte
    return out, out_ends


def put_back(data: np.ndarray, ends: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The original texts of the outputs that lie end to end in ``data``, as (bytes, ends)."""
    begins = np.concatenate([[0], ends[:-1]])
    marked = form != "plain"
    at = np.flatnonzero(data[:-2] == PREFIX[0])
    at = at[np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]]) & (data[at + 2] == PREFIX[2])]
    owner = np.searchsorted(ends, at, side="right")
    # a mark lies inside one output, and plain texts may hold marks of their own
    marks = at[marked[owner] & (at + MARK_SIZE <= ends[owner])].reshape(-1, 3)
    one, two, three = (np.zeros(len(ends), np.int64) for _ in range(3))
    one[marked], two[marked], three[marked] = marks.T + MARK_SIZE
    n_one, n_two, n_middle = two - MARK_SIZE - one, three - MARK_SIZE - two, ends - three
    swapped = form == "spm"
    n_prefix = np.where(marked, np.where(swapped, n_two, n_one), 0)
    n_middle = np.where(marked, n_middle, 0)
    prefix, suffix = np.where(swapped, two, one), np.where(swapped, one, two)
    sizes = ends - begins - np.where(marked, 3 * MARK_SIZE, 0)
    text_ends = np.cumsum(sizes)
    text_begins = text_ends - sizes
    starts = np.stack([text_begins, text_begins + n_prefix, text_begins + n_prefix + n_middle], 1).ravel()
    sources = np.stack([np.where(marked, prefix, begins), np.where(marked, three, begins),
                        np.where(marked, suffix, begins)], 1).ravel()
    return data[byte_places(starts, sources, int(sizes.sum()))], text_ends


def _by_slices(texts: pa.Array, work) -> pa.Array:
    """``work(data, ends, rows)`` on slices of a few megabytes, at least one text each, joined again."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    out, at = [pa.array([], pa.string())], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, side="right")) - 1)
        size = int(offsets[to] - offsets[at])
        data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[at])) if size else np.empty(0, np.uint8)
        made, ends = work(data, offsets[at + 1:to + 1] - offsets[at], slice(at, to))
        offsets_out = np.concatenate([[0], ends]).astype(np.int64)
        out.append(pa.Array.from_buffers(pa.large_string(), to - at, [None, pa.py_buffer(offsets_out), pa.py_buffer(made)])
                     .cast(pa.string()))
        at = to
    return pa.concat_arrays(out)


@F.arrow_udf(StringType())
def filled(text: pa.Array, form: pa.Array, n_prefix: pa.Array, n_middle: pa.Array) -> pa.Array:
    """Output of every text (not null); the counts are code points and 0 for plain texts."""
    forms, first, second = (np.asarray(x.to_pylist()) for x in (form, n_prefix, n_middle))
    return _by_slices(text, lambda data, ends, rows: rearranged(data, ends, forms[rows], first[rows], second[rows]))


@F.arrow_udf(StringType())
def restored(output: pa.Array, form: pa.Array) -> pa.Array:
    """The text that an output was made from, read from the output and its form alone."""
    forms = np.asarray(form.to_pylist())
    return _by_slices(output, lambda data, ends, rows: put_back(data, ends, forms[rows]))


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of ``docs(doc_id, text)``.

    A hash of the id draws the cuts and the form: ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``, the unchanged text.  Null texts
    count as empty, a null id as an empty one.  Empty texts and those that hold a
    mark stay plain; their part sizes are null.  A task needs some 50 bytes of
    memory for each byte of its longest text.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"), digest.alias("_digest"))
    rows = rows.withColumn("n", F.length("_text").cast("long"))

    def drawn(i: int) -> Column:
        return F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")

    one, two = drawn(0) % (F.col("n") + 1), drawn(1) % (F.col("n") + 1)
    plain = (F.col("n") == 0) | F.regexp_like("_text", F.lit(MARK)) | (drawn(2) % 100 >= FILLED_PERCENT)
    rows = rows.withColumn("form", F.when(plain, "plain").when(drawn(3) % 100 < SUFFIX_FIRST_PERCENT, "spm")
                                    .otherwise("psm"))
    cuts = F.col("form") != "plain"
    rows = rows.select("doc_id", "n", "form", "_text", F.when(cuts, F.least(one, two)).alias("prefix_chars"),
                       F.when(cuts, F.abs(one - two)).alias("middle_chars"))
    none = F.lit(0).cast("long")
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       filled("_text", "form", F.coalesce("prefix_chars", none), F.coalesce("middle_chars", none))
                       .alias("output"))


def filled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's output and of the text restored from it."""
    rows = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
