"""Prepares the `documents` table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that go on,
with the columns they had; the last one returns packed pieces. `folder` holds
the tables that a stage needs besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.llm.bpe import default_vocabulary
from masterbridge.llm.common import BROADCAST_IDS, read_table, stored
from masterbridge.llm.near_copies import drop_near_copies
from masterbridge.llm.packing import pack_documents
from masterbridge.llm.quality import keep_good
from masterbridge.llm.toxicity import held_out, score_toxicity
from masterbridge.llm.word_passages import cut_word_passages
from masterbridge.operators.joins import anti_join


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half; null and empty texts have one."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return anti_join(docs, score_toxicity(docs, labels).where("score >= 0.5"), "doc_id", BROADCAST_IDS)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go."""
    return keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies: texts whose five-word
    shingles have a Jaccard similarity of 0.8 or more."""
    return drop_near_copies(docs, shingle_words=5, similar_percent=80)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without word passages that an earlier one has. The rest of
    a text, its lines included, stays as it is."""
    return cut_word_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of one fixed length; a null or empty text is its end mark alone."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near copies", keep_one_of_near_copies),
    ("shared passages", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
