"""URL filter with host reputations learnt from labelled pages.

Each host's share of good pages is a beta-binomial estimate that leans on its
registered domain, which leans on its suffix, which leans on all labelled
pages.  The strength of each lean is fitted to how much the shares at that
level vary (empirical Bayes), so a host with few labelled pages is judged
mostly by its neighbourhood and a well-known host by its own record.  A host
is blocked only where even the upper bound of its share stays too low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.storage import stored

#: (verdict, host, path) of the rules that decide some pages outright.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Common suffixes of two labels below which domains are registered; any other suffix is one label.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "com.br", "com.cn",
            "co.in", "co.jp", "ne.jp", "or.jp", "co.kr", "com.mx", "co.nz", "com.tr", "co.za")
#: Tags, scripts and styles of a page; what is left is its text.
MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
#: A good page has so many words, and at most this share of its characters are symbols.
LEAST_WORDS, MOST_SYMBOLS = 50, 0.05
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``, both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(
        "url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, UPPER.lower()), "path": part(2)})


def rule_of(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    fits = []
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        there = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(there & F.col("path").startswith(path), F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host`` and ``good`` for each page, judged by the text of its ``html``.

    ``good`` is 1 for enough words and few symbols, else 0, and null without html.
    """
    text = F.regexp_replace("html", MARKUP, " ")
    words = F.size(F.filter(F.split("text", r"\s+"), lambda w: w != ""))
    symbols = F.length(F.regexp_replace("text", r"[^#$%*@^|~<>{}\\]", ""))
    good = (words >= LEAST_WORDS) & (symbols <= MOST_SYMBOLS * F.length("text"))
    return with_host_and_path(pages.select("url", text.alias("text"))).select(
        "host", good.cast("int").alias("good"))


def host_reputations(outcomes: DataFrame, deviations: float = 1.64,
                     suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``host``, its estimated ``share`` of good pages and the ``upper`` bound.

    ``outcomes`` has a ``host`` for each page and ``good``: 1, 0 or null where
    nobody labelled the page.  Every host gets a row, labelled or not.  A
    registered domain is one label below the last label, or below one of
    ``suffixes``.
    """
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), F.size(labels)), ".")
    depth = F.when(last(F.lit(2)).isin(*suffixes), 2).otherwise(1)
    counts = outcomes.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k")).select(
        "host", "n", "k", last(depth + 1).alias("domain"), last(depth).alias("suffix"))
    counts = stored(counts, "host_counts")
    total = counts.agg(F.sum("k"), F.sum("n")).first()
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [k for k in ("host", "domain", "suffix") if k in (level, parent)]
        own = counts.groupBy(keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        own = (own.join(above.select(parent, F.col("mean").alias("m"), F.col("variance").alias("v")), parent)
               if parent else own.withColumns({
                   "m": F.lit(((total[0] or 0) + 1) / ((total[1] or 0) + 2)), "v": F.lit(0.0)}))
        # Moments of a beta-binomial: spread beyond chance gives the strength.
        moments = own.agg(F.sum((F.col("k") - F.col("n") * F.col("m")) ** 2),
                          F.sum(F.col("n") * F.col("m") * (1 - F.col("m"))),
                          F.sum(F.col("n") * (F.col("n") - 1) * F.col("m") * (1 - F.col("m")))
                          ).first()
        within = (moments[0] - moments[1]) / moments[2] if moments[2] else 0.5
        strength = 1 / min(max(within, 0.001), 0.9) - 1
        above = own.withColumns({"s": F.lit(strength), "mean": (
            F.col("k") + strength * F.col("m")) / (F.col("n") + strength)})
        # What is unsure about the level above counts as far as a host leans on it.
        above = above.withColumn("variance", F.col("mean") * (1 - F.col("mean")) / (
            F.col("n") + F.col("s") + 1) + F.col("v") * (F.col("s") / (F.col("n") + F.col("s"))) ** 2)
    return above.select("host", F.col("mean").alias("share"),
                        (F.col("mean") + deviations * F.sqrt("variance")).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame,
               rules: Sequence[tuple[str, str, str]] = RULES, least_share: float = 0.5,
               suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Allow or block every page by its url.

    The longest rule that fits decides.  Any other page is blocked if the upper
    bound of its host's good share is below ``least_share``; shares are learnt
    from ``outcomes`` (``host`` and ``good``, see ``host_reputations``).  A host
    without outcomes is judged by its domain and suffix.  A null url, or one
    without ``://``, has an empty host.  Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``
    and the host's ``share`` for each input row.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumn("fit", rule_of(rules))
    hosts = judged.select("host", F.lit(None).cast("int").alias("good")).distinct()
    reputations = host_reputations(outcomes.select("host", "good").unionByName(hosts),
                                   suffixes=suffixes)
    by_host = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    return judged.join(reputations, "host", "left").select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", by_host).alias("verdict"), "share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every url of the pages table, with outcomes from the pages' texts."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, page_outcomes(pages))
