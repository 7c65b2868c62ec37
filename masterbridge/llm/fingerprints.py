"""Document fingerprints: one-permutation MinHash with optimal densification.

Every five-word shingle of a text is hashed once. The hash's top bits name one
of BINS bins and each bin keeps its smallest hash. An empty bin copies a bin
that a fixed pseudo-random sequence of its own reaches first, so equal places
of two fingerprints agree with a probability equal to the texts' Jaccard
similarity. Only the low BITS bits of each bin are kept; `likeness` corrects
for the matches that so few bits give by chance.

Texts of fewer than five words are one shingle; null and empty texts too, so
two empty texts are alike (1.0) and nothing else is like them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from masterbridge.llm.common import read_table, shingle_hash, words

SHINGLE_WORDS = 5
BINS = 128
BITS = 8
# A hash has 63 bits: the bin's number, then what bins compare.
BIN_SIZE = 2 ** 63 // BINS


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds column `name`: the fingerprint of `text`, one small number for each bin."""
    n = F.size("_words")
    shingles = F.when(n >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), n - SHINGLE_WORDS), lambda at: F.pmod(shingle_hash("_words", at, SHINGLE_WORDS), F.lit(2 ** 63 - 1))))
    whole = F.array(F.pmod(F.xxhash64(F.concat_ws(" ", "_words")), F.lit(2 ** 63 - 1)))
    # The largest value of each bin marks it as empty, if nothing smaller is in it.
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: i * F.lit(BIN_SIZE) + (BIN_SIZE - 1))
    bin_of = lambda x: F.shiftright(x, BIN_SIZE.bit_length() - 1)
    low = lambda x: F.when(F.pmod(x, F.lit(BIN_SIZE)) != BIN_SIZE - 1, (x.bitwiseAND(2 ** BITS - 1) - 2 ** (BITS - 1)).cast("tinyint"))
    # Odd steps visit every bin, so a sequence always ends at a bin that isn't empty.
    start, step = lambda i: F.pmod(F.hash(i), F.lit(BINS)), lambda i: F.pmod(F.hash(i, F.lit(1)), F.lit(BINS)).bitwiseOR(1)
    reached = lambda i, k: F.get("_bins", F.pmod(start(i) + k * step(i), F.lit(BINS)))
    rest = lambda i: F.get(F.filter(F.transform(F.sequence(F.lit(8), F.lit(BINS)), lambda k: reached(i, k)), lambda x: x.isNotNull()), 0)
    filled = F.transform("_bins", lambda x, i: F.coalesce(x, *[reached(i, F.lit(k)) for k in range(8)], rest(i)))
    return (
        df.withColumn("_words", words(text))
        .withColumn("_sorted", F.sort_array(F.concat(F.coalesce(shingles, whole), marks)))
        .withColumn("_bins", F.transform(
            F.filter("_sorted", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("_sorted", i - 1)))), low))
        .withColumn(name, filled)
        .drop("_words", "_sorted", "_bins"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / BINS
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, `BITS / 4` for each bin."""
    digits = BITS // 4
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("int") + 2 ** (BITS - 1)), digits, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `next`: the named columns of the document with the next greater
    doc_id; the last document's next is the first.

    Ranges of ids are handled apart. The first document of each range is also
    sent to the range before it, as a guest, so no range has to wait for another.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Approximate quantiles are ids that exist, so each one is the first of its range.
    firsts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)
                      if ranges > 1 else F.array()).first()
    firsts = sorted({firsts[0], *(firsts[1] or [])} - {None})
    bounds = F.filter(F.split(F.lit(" ".join(map(str, firsts))), " "), lambda b: b != "").cast("array<bigint>")
    own = F.greatest(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))) - 1, F.lit(0))
    guest_of = F.when(F.col("doc_id") == F.get(bounds, F.col("_range")), F.pmod(F.col("_range") - 1, F.lit(max(1, len(firsts)))))
    at = Window.partitionBy("_place.range").orderBy("_place.guest", "doc_id")
    return (
        docs.withColumn("_range", own)
        .withColumn("_place", F.explode(F.filter(F.array(
            F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
            F.struct(guest_of.alias("range"), F.lit(True).alias("guest"))), lambda p: p["range"].isNotNull())))
        .withColumn("next", F.lead(F.struct(*columns)).over(at))
        .where("not _place.guest").drop("_range", "_place"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document, and an edited copy whose second half is
    replaced by the beginning of the next document; compares both and the next one."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    near = with_next(with_fingerprint(docs, F.col("text"), "own"), ["text", "own"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next.text", F.lit(1), half))
    near = near.select("doc_id", "n_chars", "own", F.col("next.own").alias("next"), edited.alias("edited"))
    return with_fingerprint(near, F.col("edited"), "changed").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
