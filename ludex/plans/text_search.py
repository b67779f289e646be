"""Searching titles and summaries through stored indexes.

An index lists, for every piece of text (three characters of a title, or a word
of a summary), the games that have it.  It is sorted by piece, so a search reads
only the parts of its files that hold its own pieces.  Indexes are kept in the
table store and built anew once the games table has a newer load.

* :func:`forgiving_title_search` ranks titles by the pieces they share with a
  misspelt one.
* :func:`search_titles_by_pattern` finds the titles that match a regular
  expression: the index narrows them to those with the pieces that every match
  needs, and the pattern then decides.
* :func:`search_game_summaries` ranks summaries by how often and how rarely
  used the query's words are.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions import lower_each, regex_title_match
from ludex.plans.models import NEWEST_LOAD_SQL
from ludex.plans.summaries import CURRENT_GAMES_SQL, current_games
from ludex.plans.tables import store_for
from ludex.sources.catalog import GAMES, Catalog

# Weights of a word's repetitions and of a text's length in the relevance score.
REPEATS, LENGTH = 1.2, 0.75
WORD = r"[\p{L}\p{M}\p{Nd}]+"


# -- titles ------------------------------------------------------------------------------
def title_pieces(text: str | Column) -> Column:
    """The distinct runs of three characters of a title.

    Case and extra white space don't matter; the title's ends count as spaces.  A
    blank title has no pieces.
    """
    words = F.regexp_replace(lower_each(text), r"(?U)\s+", " ")
    padded = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
                       lambda i: F.substring(padded, i, F.lit(3)))
    return F.when(F.trim(words) == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(runs))


def numbered_titles(games: DataFrame) -> DataFrame:
    """Distinct (``id``, ``name``) with a ``title`` number that rises in their order."""
    titles = games.where(F.col("name").isNotNull()).select("id", "name").distinct()
    return (titles.repartitionByRange("id", "name").sortWithinPartitions("id", "name")
            .withColumn("title", F.monotonically_increasing_id()))


def title_postings(titles: DataFrame) -> DataFrame:
    """``piece``, ``title`` and the title's number of ``pieces``, sorted by piece."""
    found = titles.select("title", title_pieces("name").alias("all"))
    return (found.select(F.explode("all").alias("piece"), "title", F.size("all").alias("pieces"))
            .repartitionByRange("piece", "title").sortWithinPartitions("piece", "title"))


def title_index(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored titles of the newest games load and their pieces."""
    cat, store = Catalog(spark, root), store_for(spark, root)
    loads = {GAMES: load.id} if (load := cat.newest_load(GAMES)) else {}
    titles = store.current("game_titles", loads, lambda: numbered_titles(cat.newest(GAMES)),
                           "Titles of the newest games load, numbered by id and name.")
    return titles, store.current("game_title_pieces", loads, lambda: title_postings(titles),
                                 "Which titles have which three characters in a row.")


def similar_titles(titles: DataFrame, postings: DataFrame, term: str, k: int) -> DataFrame:
    """The ``k`` titles that share the largest part of their pieces with ``term``."""
    spark = titles.sparkSession
    own = spark.range(1).select(title_pieces(F.lit(term)).alias("p")).first()["p"]
    shared = F.count("*")
    similarity = shared / (F.first("pieces") + F.lit(len(own)) - shared)
    best = (postings.where(F.col("piece").isin(own)).groupBy("title")
            .agg(similarity.alias("similarity"))
            .orderBy(F.desc("similarity"), "title").limit(k))
    # At most k numbers, so that only their parts of the titles table are read.
    scores = {r["title"]: r["similarity"] for r in best.collect()}
    found = titles.where(F.col("title").isin(list(scores))).join(
        F.broadcast(spark.createDataFrame(list(scores.items()), "title BIGINT, similarity DOUBLE")),
        "title")
    return found.select(F.row_number().over(Window.orderBy(F.desc("similarity"), "title"))
                        .alias("rank"), "id", "name", "similarity").orderBy("rank")


def forgiving_title_search(spark: SparkSession, root: str, term: str = "verdent citadel",
                           k: int = 20) -> DataFrame:
    """The titles most like ``term``, best first, however it is spelt."""
    return similar_titles(*title_index(spark, root), term, k)


def required_pieces(pattern: str) -> set[str]:
    """Three-character pieces that every match of a regular expression contains.

    Only plain ASCII letters, digits and single spaces count, outside of groups and
    classes, unless they may be left out or repeated.  An alternative at any level
    leaves nothing to require.
    """
    if "|" in pattern or "(?" in pattern or "\\Q" in pattern:
        return set()
    plain = re.sub(r"\\[a-zA-Z0-9]\{[^}]*\}|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]", "\0", pattern.lower())
    while (inner := re.sub(r"\([^()]*\)", "\0", plain)) != plain:
        plain = inner
    plain = re.sub(r".(?:[*?]|\{[^}]*\})", "\0", plain)
    return {run[i:i + 3] for run in re.findall(r"[a-z0-9]+(?: [a-z0-9]+)*", plain)
            for i in range(len(run) - 2)}


def matching_titles(titles: DataFrame, postings: DataFrame, pattern: str) -> DataFrame:
    """The (``id``, ``name``) whose lower-cased name matches ``pattern``."""
    needed = sorted(required_pieces(pattern))
    if needed:
        having = (postings.where(F.col("piece").isin(needed)).groupBy("title").count()
                  .where(F.col("count") == len(needed)))
        titles = titles.join(having, "title", "left_semi")
    return titles.where(regex_title_match("name", pattern)).select("id", "name")


def search_titles_by_pattern(spark: SparkSession, root: str,
                             pattern: str = "citadel i+$") -> DataFrame:
    """Titles of the newest load that match a regular expression."""
    return matching_titles(*title_index(spark, root), pattern)


# -- summaries -----------------------------------------------------------------------------
def summary_words(games: DataFrame) -> DataFrame:
    """``word``, ``id``, its ``times`` in the summary and the summary's ``words``.

    Summaries without words keep one row without a word, so that all are counted.
    """
    words = games.where(F.col("summary").isNotNull()).select(
        "id", F.regexp_extract_all(lower_each("summary"), F.lit(WORD), F.lit(0)).alias("all"))
    return (words.select("id", F.size("all").alias("words"), F.explode_outer("all").alias("word"))
            .groupBy("word", "id", "words").agg(F.count("*").alias("times"))
            .repartitionByRange("word", "id").sortWithinPartitions("word", "id"))


def relevant_summaries(index: DataFrame, totals: DataFrame, games: DataFrame, query: str,
                       k: int) -> DataFrame:
    """The ``k`` games whose summaries fit the query's words best."""
    spark = index.sparkSession
    terms = spark.range(1).select(F.array_distinct(F.regexp_extract_all(
        lower_each(F.lit(query)), F.lit(WORD), F.lit(0))).alias("t")).first()["t"]
    hits = index.where(F.col("word").isin(terms))
    total = totals.first()
    # One number for each word of the query.
    rarity = {r["word"]: math.log(1 + (total["texts"] - r["count"] + 0.5) / (r["count"] + 0.5))
              for r in hits.groupBy("word").count().collect()}
    weights = spark.createDataFrame(list(rarity.items()), "word STRING, rarity DOUBLE")
    length = 1 - LENGTH + LENGTH * F.col("words") / F.lit(total["mean_words"] or 1.0)
    gain = F.col("rarity") * (REPEATS + 1) * F.col("times") / (F.col("times") + REPEATS * length)
    best = (hits.join(F.broadcast(weights), "word").groupBy("id")
            .agg(F.round(F.sum(gain), 6).alias("score")).orderBy(F.desc("score"), "id").limit(k))
    ranked = best.select(F.row_number().over(Window.orderBy(F.desc("score"), "id")).alias("rank"),
                         "id", "score")
    return games.select("id", "name").join(F.broadcast(ranked), "id").select(
        "rank", "id", "name", "score").orderBy("rank")


def search_game_summaries(spark: SparkSession, root: str, query: str = "lost island colony",
                          k: int = 20) -> DataFrame:
    """The games whose summaries fit the query's words best, most relevant first."""
    cat, store = Catalog(spark, root), store_for(spark, root)
    loads = {GAMES: load.id} if (load := cat.newest_load(GAMES)) else {}
    index = store.current("summary_words", loads, lambda: summary_words(current_games(cat)),
                          "How often each word occurs in each game's summary.")
    totals = store.current("summary_totals", loads, lambda: index.select("id", "words").distinct()
                           .agg(F.count("*").alias("texts"), F.avg("words").alias("mean_words")),
                           "Number of summaries and their mean length in words.")
    names = store.current("current_game_names", loads, lambda: current_games(cat)
                          .select("id", "name").repartitionByRange("id").sortWithinPartitions("id"),
                          "The name of each game's current version, by id.")
    return relevant_summaries(index, totals, names, query, k)


# -- reference SQL (DuckDB) over views named after the landed tables -----------------
def _pieces_sql(text: str) -> str:
    padded = rf"' ' || trim(regexp_replace(lower({text}), '[\s\p{{Z}}]+', ' ', 'g')) || ' '"
    return (f"list_distinct(list_transform(range(1, length({padded}) - 1), "
            f"lambda i: substr({padded}, i, 3)))")


FORGIVING_TITLE_SEARCH_SQL = f"""
WITH q AS (SELECT {_pieces_sql("'verdent citadel'")} AS own),
t AS (SELECT id, name, {_pieces_sql('name')} AS pieces
      FROM (SELECT DISTINCT id, name FROM games
            WHERE name IS NOT NULL AND {NEWEST_LOAD_SQL.format(t='games')})),
s AS (SELECT id, name, len(list_intersect(pieces, own)) AS shared, len(pieces) + len(own) AS total
      FROM t, q),
r AS (SELECT id, name, shared / (total - shared) AS similarity FROM s WHERE shared > 0)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, id, name) AS INTEGER) AS rank,
  id, name, similarity
FROM r QUALIFY rank <= 20
"""

SEARCH_TITLES_BY_PATTERN_SQL = f"""
SELECT DISTINCT id, name FROM games
WHERE regexp_matches(lower(name), 'citadel i+$') AND {NEWEST_LOAD_SQL.format(t='games')}
"""

SEARCH_GAME_SUMMARIES_SQL = rf"""
WITH t AS (SELECT id, name, regexp_extract_all(lower(summary), '[\p{{L}}\p{{M}}\p{{Nd}}]+') AS words
           FROM ({CURRENT_GAMES_SQL}) AS g WHERE summary IS NOT NULL),
a AS (SELECT count(*) AS texts, avg(len(words)) AS mean FROM t),
h AS (SELECT id, name, len(words) AS l, w.term,
        len(list_filter(words, lambda x: x = term)) AS f
      FROM t, (SELECT unnest(['lost', 'island', 'colony']) AS term) AS w
      WHERE list_contains(words, w.term)),
n AS (SELECT term, count(*) AS n FROM h GROUP BY term),
r AS (SELECT id, any_value(name) AS name, round(sum(
        ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM h JOIN n USING (term), a GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, name, score
FROM r QUALIFY rank <= 20
"""
