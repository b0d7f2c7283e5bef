"""Document fingerprints that can be added up: a multiset hash over paragraphs.

Every paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two.  The order of paragraphs
does not matter, and a paragraph is inserted or deleted by adding or
subtracting its vector (``combine``) without reading the rest of the text.

The vector has two parts.  ``exact`` holds 32-bit numbers hashed from the whole
paragraph; its sums decide equality.  ``bits`` counts, for each of 63 hash bits,
the paragraph's phrases that have it, three counters of 21 bits to a number;
the angle between two texts' counters estimates how many phrases they share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.llm.spans import let
from skyloom.sources.tables import read_table

EXACT_SEEDS = 4
WORD = (1 << 32) - 1
COUNTER = (1 << 21) - 1
ONE_EACH = 1 | 1 << 21 | 1 << 42
# Characters of scripts written without spaces count as words of their own, and overlong words are cut.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
WORDS = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,20}}+"
NOT_PLAIN = rf"[{UNSPACED}]|(?<!\S)\S{{21}}"
RANGES_PER_PARTITION = 8
IDS_PER_RANGE = 100


def fingerprint(text: Column) -> Column:
    """struct(exact array<long>, bits array<long>, phrases long) of a whole text; null and empty texts are equal."""
    text = F.coalesce(text, F.lit(""))
    exact = F.aggregate(
        F.split(text, "\n"), F.array(*[F.lit(0).cast("long")] * (2 * EXACT_SEEDS)),
        lambda total, paragraph: F.zip_with(total, _wide(paragraph), lambda a, b: (a + b).bitwiseAND(F.lit(WORD))))
    hashes = _phrases(text)
    counted = F.aggregate(
        hashes, F.struct(*(F.lit(0).cast("long").alias(f"b{i}") for i in range(21))),
        lambda total, h: F.struct(*((total[f"b{i}"] + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(ONE_EACH)))
                                    .alias(f"b{i}") for i in range(21))),
        lambda total: F.array(*(total[f"b{i}"] for i in range(21))))
    return F.struct(exact.alias("exact"), counted.alias("bits"), F.size(hashes).cast("long").alias("phrases"))


def _phrases(text: Column) -> Column:
    """Hashes of the phrases: at every word of a line, the word and the one after it."""
    def hashes(words_of: Callable[[Column], Column]) -> Column:
        return F.flatten(F.transform(F.split(text, "\n"), lambda line: let(words_of(line), lambda words: F.zip_with(
            words, F.slice(words, F.lit(2), F.size(words)), lambda word, after: F.xxhash64(word, after)))))

    # splitting at white space gives the same words faster where nothing else divides them
    return F.when(F.regexp_like(text, F.lit(NOT_PLAIN)), hashes(
        lambda line: F.regexp_extract_all(line, F.lit(WORDS), F.lit(0)))).otherwise(
        hashes(lambda line: F.array_remove(F.split(line, r"\s+"), "")))


def _wide(paragraph: Column) -> Column:
    hashes = [F.xxhash64(paragraph, F.lit(seed)) for seed in range(EXACT_SEEDS)]
    return F.array(*(part for h in hashes for part in (h.bitwiseAND(F.lit(WORD)), F.shiftrightunsigned(h, 32))))


def combine(a: Column, b: Column, remove: bool = False) -> Column:
    """Fingerprint of a text with the paragraphs of both (``remove``: with b's paragraphs taken out of a)."""
    sign = -1 if remove else 1
    return F.struct(
        F.zip_with(a["exact"], b["exact"], lambda x, y: (x + y * sign).bitwiseAND(F.lit(WORD))).alias("exact"),
        F.zip_with(a["bits"], b["bits"], lambda x, y: x + y * sign).alias("bits"),
        (a["phrases"] + b["phrases"] * sign).alias("phrases"))


def as_text(fp: Column) -> Column:
    """A fingerprint as one lower-case hexadecimal string."""
    def digits(numbers: Column, width: int) -> Column:
        return F.array_join(F.transform(numbers, lambda x: F.lpad(F.lower(F.hex(x)), width, "0")), "")
    return F.concat(digits(fp["exact"], 8), digits(fp["bits"], 16))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases, 0 to 1, from two fingerprints alone; 1 for equal texts."""
    def leaning(fp: Column) -> Column:
        shifts = F.array(*(F.lit(21 * i) for i in range(3)))
        return F.flatten(F.transform(shifts, lambda s: F.transform(
            fp["bits"], lambda x: F.when(s == 0, x).when(s == 21, F.shiftrightunsigned(x, 21))
                                   .otherwise(F.shiftrightunsigned(x, 42)).bitwiseAND(F.lit(COUNTER)) * 2
            - fp["phrases"])))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)

    x, y = leaning(a), leaning(b)
    size = F.sqrt(product(x, x) * product(y, y))
    angle = F.when(size > 0, product(x, y) / size).otherwise(0.0)
    return F.when(a["exact"] == b["exact"], 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), angle)))


def _range_of(place: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds are at most ``place``, by bisection."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    return let(F.lit(bounds).cast("array<bigint>"), lambda known: F.aggregate(
        F.lit(steps).cast("array<int>"), F.lit(0), lambda low, step: F.when(
            F.coalesce(F.get(known, low + step - 1) <= place, F.lit(False)), low + step).otherwise(low)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add struct ``next`` with ``columns`` of the following row in descending doc_id order (after the last: the first).

    Rows are ordered within ranges of doc_id; each range also gets a copy of the
    row that follows it.  A sample of the ids sets the bounds, so that ranges hold
    similar numbers of rows whatever the ids are.  Equal ids follow in the order of
    their text and rows without an id come last.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull())
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, ranges * IDS_PER_RANGE / max(1, ids.count()))
    seen = sorted(r["doc_id"] for r in ids.sample(share, seed=1).collect())
    bounds = sorted(set(seen[::max(1, len(seen) // ranges)]))
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    rows = docs.withColumn("_place", place).withColumn("_range", _range_of(F.col("_place"), bounds))
    heads = (docs.select(place.alias("_place")).groupBy(_range_of(F.col("_place"), bounds).alias("_range"))
                 .agg(F.max("_place").alias("_place")))
    # one row for each range reaches this window
    following = Window.orderBy("_range")
    above = heads.select("_place", F.coalesce(
        F.lead("_range").over(following),
        F.first("_range").over(following.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .alias("_before"))
    copies = F.array(F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range")),
                     F.struct(F.lit(True).alias("copy"), F.col("_before").alias("range")))
    dealt = (rows.join(F.broadcast(above), "_place", "left")
                 .withColumn("_at", F.explode(F.when(F.col("_before").isNull(), F.slice(copies, 1, 1)).otherwise(copies))))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.desc("_place"), "text")
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_at.copy"))
                 .drop("_place", "_range", "_before", "_at"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every row of ``docs(doc_id, text)`` beside that of an edited text.

    The edit replaces the last third of the text by the beginning of the next
    document's, which shows how well fingerprints tell a reworked text from
    another one.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(own.withColumn("fp", fingerprint(F.col("text"))), ["text", "fp"])
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    third = F.expr("int(n_chars div 3)")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
                      F.substring(F.col("next.text"), F.lit(1), third))
    rows = rows.select("doc_id", "n_chars", "fp", F.col("next.fp").alias("next_fp"), edited.alias("edited"))
    rows = rows.withColumn("edited_fp", fingerprint(F.col("edited")))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("fp")).alias("fingerprint"), as_text(F.col("edited_fp")).alias("edited_fingerprint"),
                       likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
                       likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
