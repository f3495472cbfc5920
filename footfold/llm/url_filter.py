"""Accepting and blocking URLs by rules and, where no rule fits, by how they are spelled.

Two character models are counted from the URLs that rules accept and reject. Each
mixes the chances after 0 to 4 preceding characters, giving a longer context more
weight the more often it was seen. A URL is judged by the mean difference of its
log-likelihoods under both, against a limit set on URLs kept out of the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfold.llm.names import keeps_underscored
from footfold.plans.storage import cut_lineage
from footfold.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 5
ALPHABET = 128.0
STEPS = 4096
# (verdict, host, path prefix)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null without one."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]
    pick = lambda values: F.coalesce(*(F.when(fit, F.lit(v)) for fit, v in zip(fits, values)))
    return pick([h + p for _, h, p in ordered]), pick([v for v, _, _ in ordered])


def _spelling(host: Column, path: Column) -> Column:
    """Host and path with marks at both ends; digits count as one character."""
    plain = F.regexp_replace(F.concat(host, path), r"[0-9]+", "0")
    return F.concat(F.lit("\u0002" * (ORDER - 1)), plain, F.lit("\u0003"))


def _grams(texts: DataFrame, width: int) -> DataFrame:
    """Each text's runs of ``width`` characters that end in one of its own."""
    places = F.sequence(F.lit(ORDER - width + 1), F.length("text") - width + 1)
    return texts.select("*", F.explode(places).alias("_at")).withColumn("gram", F.substring("text", F.col("_at"), F.lit(width))).drop("_at")


def character_models(texts: DataFrame) -> DataFrame:
    """For every run of ``ORDER`` characters, the log-ratio of its last one's chance under both models.

    ``texts`` has ``text`` and how often it was accepted and rejected, ``good``
    and ``bad``. Texts that were neither still give rows, so later look-ups find
    every run.
    """
    known = None
    for width in range(1, ORDER + 1):
        counts = _grams(texts, width).groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = F.substring("gram", 1, width - 1)
        seen = [F.sum(c).alias(f"{c}_all") for c in ("good", "bad")] + [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("good", "bad")]
        counts = counts.withColumn("context", context)
        counts = counts.join(counts.groupBy("context").agg(*seen), "context")
        if known is None:
            counts = counts.withColumns({"good_less": F.lit(1 / ALPHABET), "bad_less": F.lit(1 / ALPHABET)})
        else:
            counts = counts.withColumn("less", F.substring("gram", 2, width - 1)).join(known, "less")
        chance = {c: (F.col(c) + (F.col(f"{c}_kinds") + 1) * F.col(f"{c}_less")) / (F.col(f"{c}_all") + F.col(f"{c}_kinds") + 1) for c in ("good", "bad")}
        if width == ORDER:
            return counts.select("gram", (F.log(chance["good"]) - F.log(chance["bad"])).alias("ratio"))
        known = counts.select(F.col("gram").alias("less"), chance["good"].alias("good_less"), chance["bad"].alias("bad_less"))


def blocking_limit(scored: DataFrame, share: float) -> float:
    """The highest multiple of 1 / ``STEPS`` with at most ``share`` of the accepted URLs under it; 0 without any.

    ``scored`` has ``spelling`` and how many URLs with it were ``allowed``. They are
    counted by step first; the steps are few, since mean log-ratios have a small range.
    """
    step = F.floor(F.col("spelling") * STEPS).alias("step")
    counts = scored.where("allowed > 0").groupBy(step).agg(F.sum("allowed").alias("n"))
    up_to = Window.orderBy("step")
    counts = counts.select("step", F.sum("n").over(up_to).alias("reached"), F.sum("n").over(Window.partitionBy()).alias("all"))
    first = counts.where(F.col("reached") > share * F.col("all")).agg(F.min("step")).collect()[0][0]
    return (first or 0) / STEPS


@keeps_underscored
def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES, false_blocks: float = 0.01) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``spelling`` and ``verdict``.

    The longest fitting rule decides. Other URLs are blocked if their ``spelling``
    (mean log-ratio per character) lies under the limit that would block at most
    ``false_blocks`` of the accepted URLs kept out of the counts. Without such
    URLs the limit is 0. Null URLs have an empty host and path and are judged as
    such. Input columns named like a new one are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"_host": host, "_path": path}).drop("host", "path", "rule", "spelling", "verdict")
    pages = pages.withColumnsRenamed({"_host": "host", "_path": "path"})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    pages = pages.withColumns({"rule": rule, "_ruled": verdict, "_text": _spelling(F.col("host"), F.col("path"))})
    texts = pages.groupBy(F.col("_text").alias("text")).agg(F.count_if(F.col("_ruled") == "allow").alias("allowed"), F.count_if(F.col("_ruled") == "block").alias("blocked"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    texts = cut_lineage(spark, texts.withColumn("held_out", held_out))
    counted = texts.select("text", *(F.when(F.col("held_out"), 0).otherwise(F.col(a)).alias(b) for a, b in (("allowed", "good"), ("blocked", "bad"))))
    scored = _grams(texts.select("text"), ORDER).join(character_models(counted), "gram").groupBy("text").agg(F.avg("ratio").alias("spelling"))
    scored = cut_lineage(spark, texts.join(scored, "text"))
    limit = blocking_limit(scored.where("held_out"), false_blocks)
    by_model = F.when(F.col("spelling") < F.lit(limit), "block").otherwise("allow")
    judged = pages.join(scored.select(F.col("text").alias("_text"), "spelling"), "_text")
    return judged.withColumn("verdict", F.coalesce("_ruled", by_model)).drop("_text", "_ruled")


def run_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    judged = judge_urls(read_table(spark, base, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "spelling")
