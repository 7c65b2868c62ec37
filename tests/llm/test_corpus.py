"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the test."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from masterbridge.llm import passages
from masterbridge.llm.bpe import TextEncoder, default_vocabulary, encode_documents
from masterbridge.llm.byte_passages import remove_byte_passages
from masterbridge.llm.fingerprints import likeness, with_fingerprint, with_next
from masterbridge.llm.license_scan import LICENSES, scan_licenses
from masterbridge.llm.near_copies import drop_near_copies, near_copy_components
from masterbridge.llm.packing import WINDOW, pack, pack_documents
from masterbridge.llm.quality import fit_votes, judge, keep_good, text_counts, votes
from masterbridge.llm.toxicity import score_toxicity
from masterbridge.llm.url_filter import filter_urls, learn_models, score_urls
from masterbridge.llm.word_passages import remove_word_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, _words string, starts int, next string, places int, votes int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "ré", "sto", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage, base = prose(70), prose(200)
    texts = [None, "", " \n\t", "one", "two words", base, base, base.upper(), "x" * 200, "x" * 60, "a b " * 400]
    for _ in range(12):
        near = base.split()
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), f"{prose(30)}\n{passage}\n{prose(rng.randint(5, 60))}", prose(rng.randint(1, 90))]
    return [*texts, prose(20_000), "Ünïcode 中文 text 😀 <|endoftext|> it's 2030!", passage]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "w", 1, "n", 2, 3) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def without_earlier(texts, cut):
    """By document, the symbols outside windows that an earlier one has too."""
    first, kept = {}, {}
    for doc_id, text in sorted(texts.items()):
        symbols = cut(text or "")
        windows = [tuple(symbols[i:i + 50]) for i in range(len(symbols) - 49)]
        gone = {j for i, w in enumerate(windows) if first.get(w, doc_id) < doc_id for j in range(i, i + 50)}
        kept[doc_id] = [s for i, s in enumerate(symbols) if i not in gone]
        for w in windows:
            first.setdefault(w, doc_id)
    return kept


def test_word_passages(docs, texts):
    want = without_earlier(texts, WORD.findall)
    assert {r.doc_id: r.kept.split(" ") if r.kept else [] for r in remove_word_passages(docs).collect()} == want
    assert sum(map(len, want.values())) < sum(len(WORD.findall(t or "")) for t in texts.values())


def test_byte_passages(docs, texts):
    want = without_earlier(texts, lambda t: t.encode())
    assert {r.doc_id: list(r.kept) for r in remove_byte_passages(docs).collect()} == want


@pytest.mark.parametrize("remove", [remove_byte_passages, remove_word_passages])
def test_passages_in_many_blocks_and_shards(spark, monkeypatch, remove):
    """Common lines, runs of one character and copies, in small blocks, groups and shards."""
    monkeypatch.setattr(passages, "GROUP_ANCHORS", 50)
    monkeypatch.setattr(passages, "SHARD_SYMBOLS", 2_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng = random.Random(8)

    def some(n):
        return " ".join(rng.choice(["ab", "c", "def", "gh"]) + str(rng.randrange(40)) for _ in range(n))

    line, copied = some(70), some(200)
    texts = {i - 20: rng.choice([some(90) + "\n" + line + "\n" + some(20), "=" * rng.randrange(40, 120) + "\n" + line, copied, "x " * 80, None, some(5)]) for i in range(90)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    words = remove is remove_word_passages
    want = without_earlier(texts, WORD.findall if words else str.encode)
    try:
        got = {r.doc_id: (r.kept.split() if words else list(r.kept)) for r in remove(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == want


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (3, 50)])
def test_near_copies(docs, texts, size, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_components(docs, size, percent).collect()}
    assert got == {d: (len(sets[d]), component[d]) for d in sets}
    kept = drop_near_copies(docs, size, percent)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component.values())


def test_pipeline_drops_copies_of_similarity_above_four_fifths(spark):
    import corpus_pipeline

    def text(*changed):
        return " ".join(f"changed{i}" if i in changed else f"word{i}" for i in range(96))

    # Of 102 five-word shingles, the second text shares 82 with the first; of 101 four-word ones it would be 85, of 107 the third shares 77.
    table = spark.createDataFrame([(1, text()), (2, text(30, 60)), (3, text(10, 40, 80))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, table, "").orderBy("doc_id").collect()] == [1, 3]


def test_a_word_of_very_many_letters():
    """Made up, like a gene: as many table look-ups for each letter as in a short word."""
    from tokenizers import Tokenizer

    letters = "".join(random.Random(2).choices("acgt", k=200_000))
    ids = np.frombuffer(TextEncoder(default_vocabulary()).encode(letters), "<i4").tolist()
    assert ids == Tokenizer.from_file(default_vocabulary()).encode(letters, add_special_tokens=False).ids


def test_rare_words_take_few_lookups_per_token():
    """Words that occur once can't be remembered; the search for their tokens starts close to the right length."""
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

    automaton = TextEncoder(default_vocabulary()).automaton
    automaton.inner = Counted(automaton.inner)
    rng = random.Random(1)
    made_up = ["".join(rng.choices(["th", "er", "on", "ti", "sch", "au", "ba", "ing", "lo"], k=5)) for _ in range(2000)]
    tokens = sum(len(automaton.encode(word)) for word in made_up)
    assert automaton.inner.asked < 3.5 * tokens


def test_encoding_equals_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_vocabulary())
    for r in encode_documents(docs, default_vocabulary()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    encoder, rng = TextEncoder(default_vocabulary()), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("aeinrthsodΣİßé́'’ 19½\x1c\x85\xa0中😀.,<|") for _ in range(rng.randint(1, 20)))
        assert [int.from_bytes(encoder.encode(text)[i:i + 4], "little") for i in range(0, len(encoder.encode(text)), 4)] == \
            library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, texts):
    encoder = TextEncoder(default_vocabulary())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, default_vocabulary()).collect():
        pieces[r.doc_id].append((r.start, r.token_bytes))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {d: b"".join(b for _, b in sorted(p)) for d, p in pieces.items()} == \
        {d: encoder.encode(t) + (1).to_bytes(4, "little") for d, t in texts.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= WINDOW and end & (end - 1) == 0
    assert pack([]) == ([], 0)


def test_quality_counts_and_votes(docs, texts):
    for r in text_counts(docs).collect():
        text, words = texts[r.doc_id] or "", WORD.findall(texts[r.doc_id] or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    voted = votes(text_counts(docs))
    judged = {r.doc_id: r.kept for r in judge(voted, fit_votes(voted)).collect()}
    assert not judged[3] and judged[8] and keep_good(docs).columns == docs.columns


def test_fingerprints_estimate_similarity(spark, docs, texts):
    near = with_next(with_fingerprint(docs.select("doc_id", "text"), F.col("text"), "own"), ["doc_id", "own"])
    shingles = {d: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for d, w in ((d, WORD.findall(t or "")) for d, t in texts.items())}
    ids, errors = sorted(texts), []
    for r in near.select("doc_id", F.col("next.doc_id").alias("after"), likeness(F.col("own"), F.col("next.own")).alias("like")).collect():
        assert r.after == ids[(ids.index(r.doc_id) + 1) % len(ids)]
        a, b = shingles[r.doc_id], shingles[r.after]
        errors.append(r.like - len(a & b) / len(a | b))
    assert len(errors) == len(ids) and max(map(abs, errors)) < 0.2 and abs(sum(errors)) / len(errors) < 0.03


def test_licenses(spark):
    mit = (LICENSES / "MIT.txt").read_text(encoding="utf-8")
    rows = [(1, mit.upper().replace("<YEAR>", "2020")), (2, mit.replace("free of charge", "for a fee")), (3, None), (4, "Text.\r\nreleased under the MIT licence\n")]
    got = {r.doc_id: (r.license, r.named_licenses) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, []), 4: (None, ["MIT"])}


def test_licenses_with_other_headings_line_ends_and_holders(spark):
    full = {p.stem: p.read_text(encoding="utf-8") for p in LICENSES.glob("*.txt") if p.stem not in ("notices", "headings")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"} <= set(full)
    bsd = full["BSD-3-Clause"].replace("the copyright holder nor", "Example Works nor").replace("retain the above copyright", "retain the above\ncopyright")
    more = {"MIT": full["MIT"].partition("\n")[2], "BSD-3-Clause": "BSD 3-Clause License\n\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "),
            "GPL-2.0": full["GPL-2.0"].partition("END OF TERMS")[0]}
    rows = [*full.items(), *more.items(), (None, full["Apache-2.0"].replace("(c) You must retain", "(c) You may drop")),
            (None, "Some text.\nCopyright 2020 Example Works. All rights reserved.\n"), (None, "All rights reserved.")]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(table).collect()}
    assert [got[i].license for i in range(len(rows))] == [name for name, _ in rows]
    assert got[len(rows) - 1].named_licenses == got[len(rows) - 2].named_licenses == ["All rights reserved"]
    own = spark.createDataFrame([("Own-1.0", "Do as you like."), ("Own-1.1", "do as you like")], "license string, text string")
    asked = spark.createDataFrame([(1, "DO AS YOU LIKE"), (2, full["MIT"]), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.license for r in scan_licenses(asked, own).collect()} == {1: "Own-1.0", 2: None, 3: None}


def test_toxicity_on_held_out_documents(spark):
    rng, rows = random.Random(2), []
    for i in range(600):
        words = [rng.choice(["river", "stone", "light", "paper", "green", "house", "cloud"]) + rng.choice("abcdefgh") for _ in range(60)]
        toxic = i % 5 == 0
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = rng.choice(["grunthead", "wormface", "slimeball", "dungheap"])  # made-up insults
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id % 3 <> 0")).collect()}
    held_out = [(scores[i] >= 0.5) == bool(t) for i, _, t in rows if i % 3 == 0]
    assert sum(held_out) / len(held_out) > 0.97 and scores[600] == scores[601] < 0.5


def test_urls(spark):
    rows = [(i, f"https://good{i}.example.org/fr/{i}") for i in range(40)] + [(100 + i, f"http://bad{i}.spam.net/x{i}") for i in range(40)]
    odd = {200: "https://A.Example.NET/en/1?q#f", 201: None, 202: "no address", 203: "http://fornet/", 204: "http://net", 205: "https://good7.example.org/de/7"}
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows + list(odd.items()), "page_id long, url string")).collect()}
    assert (got[200].host, got[200].path, got[200].rule, got[200].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (got[201].host, got[201].path, got[202].host, got[203].rule, got[204].rule) == ("", "", "", None, None)
    assert {got[i].verdict for i in range(40)} == {"allow"} == {got[205].verdict} and {got[100 + i].verdict for i in range(40)} == {"block"}


def test_urls_are_judged_by_their_queries_too(spark):
    rows = [(i, f"https://a{i}.example.org/fr/x?view=reader{i}") for i in range(60)] + [(100 + i, f"https://a{i}.example.net/fr/x#click=banner{i}") for i in range(60)]
    rows += [(200, "https://Other.com/x?view=reader7"), (201, "https://Other.com/x#click=banner7"), (202, "view=reader7"), (203, "click=banner7")]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[200].host, got[200].path) == (got[201].host, got[201].path) == ("other.com", "/x")
    assert [got[i].verdict for i in range(200, 204)] == ["allow", "block", "allow", "block"]


def test_url_scores_equal_those_of_whole_models(spark):
    urls = {v: [f"{v}{i}.example.org/{i % 7}" for i in range(50)] for v in ("allow", "block")}

    def probability(verdict, context, character):
        p = 1 / 256
        for k in range(len(context) + 1):
            after = [t[i] for t in (f"\x02{u}\x03" for u in urls[verdict]) for i in range(max(1, k), len(t)) if t[i - k:i] == context[len(context) - k:]]
            p = (after.count(character) + len(set(after)) * p) / (len(after) + len(set(after))) if after else p
        return p

    models = learn_models(spark.createDataFrame([(v, u) for v in urls for u in urls[v]], "verdict string, url string"))
    asked = ["allow7.example.org/0", "new.example.com/é", ""]
    for row in score_urls(spark.createDataFrame([(u,) for u in asked], "url string"), models).collect():
        text = f"\x02{row.url}\x03"
        steps = [math.log(probability("allow", text[max(0, i - 5):i], text[i]) / probability("block", text[max(0, i - 5):i], text[i])) for i in range(1, len(text))]
        assert row.score == pytest.approx(sum(steps) / len(steps))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (remove_word_passages(none), remove_byte_passages(none), near_copy_components(none), encode_documents(none, default_vocabulary()),
                   pack_documents(none, default_vocabulary()), keep_good(none), scan_licenses(none), score_toxicity(none, labels),
                   with_next(none, ["doc_id"]), filter_urls(spark.createDataFrame([], "page_id long, url string"))):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns
    left = {r.doc_id: r.text for r in docs.collect()}
    assert 0.5 * first.count() < len(left) < first.count()
    assert hashlib.sha256(b"".join(r.text.encode() for r in first.where("doc_id = 1").collect())).digest() == hashlib.sha256(left[1].encode()).digest()
