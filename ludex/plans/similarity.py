"""'More like this': the most similar games by shared genres and platforms.

A game's feature set is its known genre ids and known platform ids;
similarity is the Jaccard share of two sets, and each game lists the ``k``
other games with the highest similarity (ties to the smaller id).

The answer is exact without comparing all pairs of games:

* Similarity depends only on the two feature sets, so the work is done on
  distinct feature sets (signatures), each keeping its game count and its
  ``k+1`` smallest game ids (picked with a salted two-stage top-n, so a
  signature shared by a third of the catalog is no hot spot).
* Features are numbered from rarest to most common and each signature
  becomes a pair of 63-bit masks, so the overlap of two signatures is a bit
  count: candidate pairs carry two integers and two masks, never arrays.
* A first round probes each signature's posting list only with its rarest
  feature; the ``(k+1)``-th best game found there gives a lower bound
  ``theta`` on the similarity the signature needs.  Any set with Jaccard >=
  theta shares one of the first ``|s| - ceil(theta * |s|) + 1`` features of
  the signature (prefix filtering), so the second round probes only that
  prefix, and common features, numbered last, are rarely probed.
* A probe through prefix feature ``i`` keeps a candidate only if it holds
  none of the features before ``i``: every pair is produced once, without a
  de-duplicating shuffle.  The probe side is replicated over salt buckets and
  the posting lists are split by them, so the list of a feature found on most
  games is joined in many tasks.
* Candidates with similarity >= theta are expanded to their signatures'
  first ids; each signature keeps its best ``k+1`` games, and every game
  drops itself and keeps ``k``.

With more than 126 distinct features the overlap is computed from the
feature arrays instead of masks (same result, more data per pair).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.operators.ranking import top_n_per_group
from ludex.plans.summaries import current_games, genre_members, platform_members
from ludex.sources.catalog import Catalog

MASK_BITS = 63
SALTS = 16


def feature_tokens(cat: Catalog) -> DataFrame:
    """(game_id, token) for each known genre ('g<id>') and platform ('p<id>')."""
    games = current_games(cat).select("id", "genres", "platforms")
    return (genre_members(cat, games).select("game_id", F.concat(F.lit("g"), "genre_id").alias("token"))
            .unionByName(platform_members(cat, games)
                         .select("game_id", F.concat(F.lit("p"), "platform_id").alias("token"))))


def _mask(ranks: Column, part: int) -> Column:
    """Bits of the feature numbers in ``[part * 63, part * 63 + 63)``."""
    lo, hi = part * MASK_BITS, (part + 1) * MASK_BITS
    return F.aggregate(ranks, F.lit(0).cast("bigint"),
                       lambda acc, r: F.when((r >= lo) & (r < hi),
                                             # 2^(r - lo) is exact in a double up to 2^62.
                                             acc.bitwiseOR(F.pow(F.lit(2.0), r - lo)
                                                           .cast("bigint")))
                       .otherwise(acc))


def signatures(tokens: DataFrame, k: int) -> tuple[DataFrame, DataFrame, int]:
    """Per game its signature, per signature its feature numbers (rarest
    first), masks, size, game count and ``k+1`` smallest game ids, and the
    number of distinct features."""
    df = tokens.groupBy("token").agg(F.count("*").alias("_df"))
    # One row per distinct feature (known genre and platform ids).
    rank = df.select("token", (F.row_number().over(
        Window.orderBy(F.col("_df").asc(), F.col("token").asc())) - 1).cast("int").alias("r"))
    features = rank.count()
    # A signature's key is exact: its two masks, or the feature list as text
    # when there are too many features for the masks.
    per_game = (tokens.join(rank, "token").groupBy("game_id")
                .agg(F.array_sort(F.collect_list("r")).alias("ranks"))
                .withColumn("m0", _mask(F.col("ranks"), 0))
                .withColumn("m1", _mask(F.col("ranks"), 1))
                .withColumn("sig", F.struct("m0", "m1") if features <= 2 * MASK_BITS
                            else F.array_join(F.col("ranks"), ",")))
    first_ids = top_n_per_group(per_game.select("sig", "game_id"), ["sig"],
                                [F.col("game_id").asc()], k + 1, salt_by=["game_id"])
    sigs = (per_game.groupBy("sig").agg(F.first("ranks").alias("ranks"),
                                       F.first("m0").alias("m0"), F.first("m1").alias("m1"),
                                       F.count("*").alias("games"))
            .join(first_ids.groupBy("sig").agg(
                F.array_sort(F.collect_list("game_id")).alias("first_ids")), "sig")
            .withColumn("size", F.size("ranks")))
    return per_game.select("game_id", "sig"), sigs, features


def _candidates(probes: DataFrame, sigs: DataFrame, use_masks: bool) -> DataFrame:
    """(s, theta, t, sim, t_games, t_ids) for each probe (s, feature, the
    features before it) and each signature t that holds the feature but none
    of the features before it."""
    postings = sigs.select(F.col("sig").alias("t"), F.explode("ranks").alias("r"),
                           F.col("m0").alias("t0"), F.col("m1").alias("t1"),
                           F.col("ranks").alias("t_ranks"), F.col("size").alias("t_size"),
                           F.col("games").alias("t_games"), F.col("first_ids").alias("t_ids"))
    postings = postings.withColumn("_salt", F.pmod(F.xxhash64(F.col("t")), F.lit(SALTS)))
    salted = probes.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    pairs = salted.join(postings, ["r", "_salt"])
    if use_masks:
        first_shared = ((F.col("t0").bitwiseAND(F.col("b0")) == 0)
                        & (F.col("t1").bitwiseAND(F.col("b1")) == 0))
        overlap = (F.bit_count(F.col("t0").bitwiseAND(F.col("s0")))
                   + F.bit_count(F.col("t1").bitwiseAND(F.col("s1"))))
    else:
        first_shared = F.size(F.array_intersect("t_ranks", "before")) == 0
        overlap = F.size(F.array_intersect("t_ranks", "s_ranks"))
    return (pairs.where(first_shared)
            .withColumn("_o", overlap)
            .select("s", "theta", "t", "t_games", "t_ids",
                    (F.col("_o") / (F.col("s_size") + F.col("t_size") - F.col("_o"))).alias("sim")))


def _probes(sigs: DataFrame, prefix: Column) -> DataFrame:
    """One row per probed prefix feature of each signature, with the
    features before it."""
    rows = sigs.select(F.col("sig").alias("s"), F.col("ranks").alias("s_ranks"),
                       F.col("m0").alias("s0"), F.col("m1").alias("s1"),
                       F.col("size").alias("s_size"), "theta",
                       F.posexplode(F.slice("ranks", 1, prefix)).alias("i", "r"))
    before = F.slice("s_ranks", 1, F.col("i"))
    return rows.select("*", before.alias("before"),
                       _mask(before, 0).alias("b0"), _mask(before, 1).alias("b1"))


def similar_games_of(cat: Catalog, k: int = 5) -> DataFrame:
    need = k + 1
    game_sig, sigs, features = signatures(feature_tokens(cat), k)
    use_masks = features <= 2 * MASK_BITS
    sigs = sigs.persist()

    # Round 1: probe with the rarest feature only; bound the needed similarity.
    seeds = (_candidates(_probes(sigs.withColumn("theta", F.lit(0.0)), F.lit(1)), sigs,
                         use_masks)
             .groupBy("s", "sim").agg(F.sum("t_games").alias("games")))
    best_first = Window.partitionBy("s").orderBy(F.col("sim").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    # The window holds the distinct similarities of one signature: a few dozen.
    theta = (seeds.withColumn("_upto", F.sum("games").over(best_first))
             .where(F.col("_upto") >= need)
             .groupBy(F.col("s").alias("sig")).agg(F.max("sim").alias("theta")))
    # Signatures that did not find k+1 games keep theta = 0 (probe everything).
    bounded = (sigs.join(theta, "sig", "left")
               .withColumn("theta", F.coalesce("theta", F.lit(0.0))))
    # The small tolerance keeps rounding from shortening a prefix.
    prefix = (F.col("size") - F.ceil(F.col("theta") * F.col("size") - F.lit(1e-9)).cast("int")
              + 1)

    # Round 2: probe the prefix; keep candidates at or above theta.
    candidates = (_candidates(_probes(bounded, F.greatest(prefix, F.lit(1))), sigs, use_masks)
                  .where(F.col("sim") >= F.col("theta"))
                  .select("s", "sim", F.explode("t_ids").alias("similar_id")))
    best = top_n_per_group(candidates, ["s"],
                           [F.col("sim").desc(), F.col("similar_id").asc()], need,
                           salt_by=["similar_id"])
    per_sig = best.groupBy(F.col("s").alias("sig")).agg(
        F.array_sort(F.collect_list(F.struct("row_number", "similar_id", "sim"))).alias("best"))

    # Each game takes its signature's list without itself.
    listed = (game_sig.join(per_sig, "sig")
              .select("game_id", F.filter("best", lambda x: x["similar_id"] != F.col("game_id"))
                      .alias("best")))
    return (listed.select("game_id", F.posexplode(F.slice("best", 1, k)).alias("pos", "b"))
            .select("game_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("b.similar_id").alias("similar_id"),
                    F.col("b.sim").alias("similarity")))


def similar_games(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return similar_games_of(Catalog(spark, root), k)


# -- reference SQL (DuckDB): the brute-force answer over all pairs, for tests ----------
def _similar_games_sql() -> str:
    from ludex.plans.summaries import _WITH_CURRENT
    return f"""{_WITH_CURRENT},
f AS (SELECT game_id, list(token) AS toks FROM (
        SELECT game_id, 'g' || genre_id AS token FROM gm
        UNION ALL SELECT game_id, 'p' || platform_id FROM pm) GROUP BY game_id),
s AS (SELECT a.game_id, b.game_id AS similar_id,
        len(list_intersect(a.toks, b.toks)) AS o, len(a.toks) AS na, len(b.toks) AS nb
      FROM f a JOIN f b ON a.game_id <> b.game_id)
SELECT game_id,
  CAST(row_number() OVER (PARTITION BY game_id ORDER BY o / (na + nb - o) DESC, similar_id)
       AS INTEGER) AS rank,
  similar_id, o / (na + nb - o) AS similarity
FROM s WHERE o > 0
QUALIFY rank <= 5
"""


SIMILAR_GAMES_SQL = _similar_games_sql()
