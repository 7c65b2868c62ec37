"""License scans: canonical digests of whole texts looked up among known licenses.

A text's canonical form is in lower case, without punctuation, list markers and
copyright lines, with equivalent spellings and all names of holders made one and
single blanks between words. Two texts are the same license if the SHA-256 of
that form is equal. Documents are also searched for lines that name a license or
reserve all rights.

Known licenses are the files in `licenses/`: one for each full text, named by
its SPDX identifier, `headings.txt` with the headings a text can have or lack,
and `notices.txt` with lines that name one. Callers can give a table of their
own instead. Null and empty texts have an empty canonical form and match nothing.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.llm.common import read_table

LICENSES = Path(__file__).parent / "licenses"
# Lines of a license's own sentences can begin with "copyright notice" or "(c) You must", too.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(copyright(?!\s+(notice|holder|owner|law|license|statement|interest|and|or|on|in|to|of|is)s?\b|[,.;])"
                  r"|\(c\)(?!\s+(you|under|the|any|an?|if|to|in|for|that)\b)|©|all rights reserved)[^\n]*")
LIST_MARKER = r"(?m)^[^\p{L}\p{N}\n]*(\d{1,2}|[a-z])[.)]\s"
RESERVED_LINE = r"(?m)\ball rights reserved[^\p{L}\p{N}\n]*$"
RESERVED = "All rights reserved"
# Phrases with a holder's name, in canonical form, and what they become.
HOLDERS = {r"neither the names? of .{1,200}? nor the names of (its|any) contributors": "neither holder nor contributors",
           r"software is provided by .{1,200}? as is": "software is provided as is",
           r"in no event shall .{1,200}? be liable": "in no event shall holder be liable"}
TERMS_END = "END OF TERMS AND CONDITIONS"
SAME_WORDS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
              "acknowledgement": "acknowledgment", "organisation": "organization", "merchantibility": "merchantability",
              "non infringement": "noninfringement", "owner": "holder", "favour": "favor"}


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty ones."""
    kept = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, ""), LIST_MARKER, "")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", " \n "), F.lit(" "))
    same = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SAME_WORDS.items(), plain)
    return F.filter(F.transform(F.split(same, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical_digest(lines: Column) -> Column:
    return F.sha2(reduce(lambda t, pair: F.regexp_replace(t, *pair), HOLDERS.items(), F.array_join(lines, " ")), 256)


def _pairs(name: str) -> list[list[str]]:
    return [line.split("\t") for line in (LICENSES / name).read_text(encoding="utf-8").splitlines()]


def license_texts(spark: SparkSession) -> DataFrame:
    """`license` and `text` of the licenses in `licenses/`: with each usual heading
    and without, and with and without what follows the end of the terms."""
    headings, rows = _pairs("headings.txt"), []
    for path in sorted(LICENSES.glob("*.txt")):
        if path.stem in ("notices", "headings"):
            continue
        text = path.read_text(encoding="utf-8")
        own = [heading for name, heading in headings if name == path.stem]
        first, _, rest = text.partition("\n")
        body = rest if first.strip() in own else text
        rows += [(path.stem, f"{heading}\n{body}") for heading in ["", *own]]
        if TERMS_END in text:
            terms = text[:text.index(TERMS_END)]
            rows += [(path.stem, terms), (path.stem, terms + TERMS_END)]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Per document: canonical digest, the license that it is as a whole (or
    null), and the licenses that its lines name, sorted, with RESERVED among them
    where a line ends in those words. `licenses` has the columns `license` and
    `text`; without it, those of `license_texts` are known."""
    known = license_texts(docs.sparkSession) if licenses is None else licenses
    known = known.select("license", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    known = known.groupBy(canonical_digest(F.col("lines")).alias("digest")).agg(F.min("license").alias("license"))
    notices = F.array(*[F.struct(canonical_lines(F.lit(text))[0].alias("line"), F.lit(name).alias("license")) for name, text in _pairs("notices.txt")])
    named = F.transform(F.filter(notices, lambda n: F.array_contains("_lines", n["line"])), lambda n: n["license"])
    reserved = F.when(F.lower("text").rlike(RESERVED_LINE), F.array(F.lit(RESERVED))).otherwise(F.array().cast("array<string>"))
    return (
        docs.select("doc_id", canonical_lines(F.col("text")).alias("_lines"), reserved.alias("_reserved"))
        .select("doc_id", canonical_digest(F.col("_lines")).alias("digest"),
                F.array_sort(F.array_distinct(F.concat(named, "_reserved"))).alias("named_licenses"))
        .join(F.broadcast(known), "digest", "left")
        .select("doc_id", F.col("digest").alias("canonical_sha256"), "license", "named_licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return scan_licenses(read_table(spark, folder, "documents"))
