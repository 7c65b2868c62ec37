"""URL filters: rules for hosts and paths, and a language model for the rest.

A URL that a rule fits gets the rule's verdict; the longest rule wins. The
others are judged by two character models of variable order, one of allowed
and one of blocked URLs, both learned from the URLs that rules decide: the
difference of their log-likelihoods per character is compared with a threshold
that separates held-back allowed and blocked URLs best. Probabilities are
smoothed by mixing each context with the next shorter one (Witten-Bell).

Rules see host and path only; the models read the whole URL, from its scheme to
its query and fragment. A null URL, or one without `://`, has an empty host and
path; the models judge it like any other, a null one as an empty text. Without URLs to learn from, everything undecided is allowed.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterbridge.llm.common import Remembered, read_table, stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ORDER = 5
VERDICTS = ("allow", "block")
# Characters of URLs that are scored together, on average.
BLOCK_CHARACTERS = 1_000_000
# Partial counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
# A fifth of the decided URLs sets the threshold, by a hash.
HELD_BACK = 5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; empty where it has no `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def whole_url(url: Column, host: Column) -> Column:
    """The URL with its host in lower case, as the models read it; empty for null."""
    start = F.instr(url, "://") + 3
    spelled = F.concat(F.substring(url, 1, start - 1), host, F.substring(url, start + F.length(host), F.length(url)))
    return F.coalesce(F.when(F.instr(url, "://") > 0, spelled).otherwise(url), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path begins the URL's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _marked(url: str) -> str:
    return f"\x02{url}\x03"


def _count_characters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of each context with its next character, by verdict."""
    def flush(counts: Counter) -> pd.DataFrame:
        verdicts, grams = zip(*counts, strict=True)
        return pd.DataFrame({"verdict": verdicts, "gram": grams, "n": list(counts.values())})

    counts: Counter = Counter()
    for rows in batches:
        for verdict, url in zip(rows["verdict"], rows["url"], strict=True):
            url = _marked(url)
            counts.update((verdict, url[max(0, i - k):i + 1]) for i in range(1, len(url)) for k in range(min(i, ORDER) + 1))
            if len(counts) > HELD_COUNTS:
                yield flush(counts)
                counts.clear()
    if counts:
        yield flush(counts)


def learn_models(decided: DataFrame) -> DataFrame:
    """Both models as a table, from URLs with their verdicts.

    Per string (`part`) and verdict: how often it occurs (`n`), how often any
    character follows it (`seen`), and how many different ones do (`kinds`)."""
    counts = decided.select("verdict", "url").mapInPandas(_count_characters, "verdict string, gram string, n long")
    counts = counts.groupBy("verdict", "gram").agg(F.sum("n").alias("n"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    context = F.expr("substring(gram, 1, length(gram) - 1)")
    both = counts.select("verdict", F.inline(F.array(
        F.struct(F.col("gram").alias("part"), F.col("n"), none.alias("seen"), none.alias("kinds")),
        F.struct(context.alias("part"), none.alias("n"), F.col("n").alias("seen"), one.alias("kinds")))))
    return both.groupBy("part").agg(*[
        F.sum(F.when(F.col("verdict") == verdict, F.col(what)).otherwise(0)).alias(f"{verdict}_{what}")
        for verdict in VERDICTS for what in ("n", "seen", "kinds")])


class UrlModel:
    """A smoothed variable-order Markov model from the rows of its table."""

    def __init__(self, rows: pd.DataFrame, verdict: str):
        def column(what: str) -> dict[str, int]:
            known = rows[rows[f"{verdict}_{what}"] > 0]
            return dict(zip(known["part"], known[f"{verdict}_{what}"].tolist(), strict=True))

        self.counts, self.seen, self.kinds = column("n"), column("seen"), column("kinds")

    def probability(self, gram: str) -> float:
        """That the last character follows the ones before it."""
        p = 1 / 256
        for start in range(len(gram) - 1, -1, -1):
            context = gram[start:-1]
            if context not in self.kinds:
                break
            kinds = self.kinds[context]
            p = (self.counts.get(gram[start:], 0) + kinds * p) / (self.seen[context] + kinds)
        return p


def _parts(rows: pd.DataFrame) -> pd.DataFrame:
    """The different strings whose counts a block of URLs needs."""
    parts = {""}
    for url in map(_marked, rows["url"]):
        parts.update(url[i:i + k] for i in range(len(url)) for k in range(1, ORDER + 2))
    return pd.DataFrame({"block": rows["block"].iloc[0], "part": list(parts)})


def score_urls(urls: DataFrame, models: DataFrame) -> DataFrame:
    """Adds `score`: how much likelier `url` is as an allowed one, in log units
    per character.

    The models grow with the URLs they are learned from, so no task holds them
    whole: URLs are dealt to blocks, and each block gets the rows it needs."""
    spread = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    characters = urls.agg(F.sum(F.length("url"))).first()[0] or 0
    blocks = spread + characters // BLOCK_CHARACTERS
    columns = urls.columns
    schema = ", ".join(f"`{name}` {kind}" for name, kind in urls.dtypes) + ", score double"
    urls = urls.withColumn("block", F.pmod(F.xxhash64(*columns), F.lit(blocks)))
    needed = urls.select("block", "url").groupBy("block").applyInPandas(_parts, "block long, part string").join(models, "part")

    def run(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        good, bad = (UrlModel(known, verdict) for verdict in VERDICTS)
        ratio = Remembered(lambda gram: log(good.probability(gram) / bad.probability(gram)))
        scores = [sum(ratio[url[max(0, i - ORDER):i + 1]] for i in range(1, len(url))) / (len(url) - 1) for url in map(_marked, rows["url"])]
        return rows[columns].assign(score=pd.Series(scores, rows.index, float))

    return urls.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(run, schema)


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per page: host, path, the rule that decided (or null) and the verdict."""
    rules = rules or RULES
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), whole_url(F.col("url"), host).alias("url"))
    verdict_of = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decided, back = verdict_of[F.col("rule")], F.pmod(F.xxhash64("url"), F.lit(HELD_BACK)) == 0
    models = learn_models(pages.where(F.col("rule").isNotNull() & ~back).withColumn("verdict", decided))
    scored = stored(score_urls(pages, models), "url-scores")
    threshold = best_threshold(scored.where(F.col("rule").isNotNull() & back).withColumn("verdict", decided))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(decided, judged).alias("verdict"), "score")


def best_threshold(scored: DataFrame) -> float:
    """The score that best separates allowed from blocked URLs, to a hundredth:
    the middle of all those with the least sum of both error rates."""
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.round(F.col("score") * 100))).cast("int")
    rows = scored.groupBy(step.alias("step"), "verdict").count().collect()
    total = Counter()
    at = {"allow": Counter(), "block": Counter()}
    for row in rows:
        total[row["verdict"]] += row["count"]
        at[row["verdict"]][row["step"]] += row["count"]
    if not (total["allow"] and total["block"]):
        return 0.0
    errors, wrong_allow, right_block = {}, 0, 0
    for t in range(-1000, 1002):
        errors[t] = wrong_allow / total["allow"] + 1 - right_block / total["block"]
        wrong_allow += at["allow"][t]
        right_block += at["block"][t]
    least = min(errors.values())
    best = [t for t, e in errors.items() if e <= least + 1e-12]
    return (best[0] + best[-1] - 1) / 200


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return filter_urls(read_table(spark, folder, "pages"))
