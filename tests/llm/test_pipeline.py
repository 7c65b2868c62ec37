"""The corpus pipeline as a whole. All texts are made up for the test."""

import random

import numpy as np

import corpus_pipeline
from masterbridge.llm import common
from masterbridge.llm.packing import WINDOW
from masterbridge.llm.word_passages import cut_word_passages, without_words


def prose(rng, n):
    """Sentences of invented words, each on a line of its own."""
    words = ["".join(rng.choice(["ka", "lo", "mi", "re", "sto", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 9]) + "." for i in range(0, n, 9))


def test_text_keeps_its_layout():
    text = "\n Title\n\n- one  two\n- three\tfour \n\n end"
    assert without_words(text, lambda n: np.zeros(n, bool)) == text
    assert without_words(text, lambda n: np.isin(np.arange(n), [2, 3, 7])) == "\n Title\n\n- - three\tfour \n\n "
    assert without_words("", lambda n: np.zeros(n, bool)) == ""


def test_passages_are_cut_out_of_the_original_text(spark, monkeypatch):
    rng = random.Random(8)
    shared = prose(rng, 80)
    first = f"Head\n\n* {prose(rng, 30)}\n\n{shared}\n\n* end"
    rows = [(1, first, len(first), "x", 1), (2, f"Title\n\n- item one\n{shared}\n\n- item  two\n", 0, "y", 2), (3, None, None, None, None), (4, "short\n text ", 12, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string, runs int")
    trimmed = "Title\n\n- item one\n- item  two\n"
    want = [rows[0], (2, trimmed, len(trimmed), "y", 2), *rows[2:]]
    assert [tuple(r) for r in cut_word_passages(docs).orderBy("doc_id").collect()] == want
    monkeypatch.setattr(common, "BROADCAST_IDS", 0)  # all texts are shuffled
    assert [tuple(r) for r in cut_word_passages(docs).orderBy("doc_id").collect()] == want


def test_whole_run(spark, tmp_path):
    """Nulls, an empty text, copies, a shared passage and columns that operators use themselves."""
    rng = random.Random(9)
    shared = prose(rng, 90)
    texts = [prose(rng, 150) for _ in range(40)]
    texts += [None, "", texts[0], texts[1] + " more", f"{prose(rng, 60)}\n{shared}\n{prose(rng, 60)}", f"{prose(rng, 70)}\n{shared}\n{prose(rng, 70)}"]
    rows = [(i, t, "en", "web", len(t or ""), "k", 1, None) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, score int, cut string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(40)) | {44, 45}
    assert sum(r.length for r in packed) > 40 * 150 and max(r.offset + r.length for r in packed) <= WINDOW


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
