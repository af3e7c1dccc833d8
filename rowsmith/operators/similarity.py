"""Near-duplicate users: URL-id sets, MinHash signatures, LSH bands, candidate
pairs, exact Jaccard scores and top-k selection.

Users with exactly equal URL sets are collapsed first into one *set* each
(``set_id`` = the smallest member id as text). Hashing, banding, bucketing and
scoring run once per distinct set; user pairs are produced from set pairs only
where a result needs them, so a crowd of identical crawlers costs one set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODULUS = 89997
N_HASHES = 100
ROWS_PER_BAND = 20
MIN_ITEMS = 11
IDENTICAL_SCORE = -1.0
#: Sets of one bucket that a task compares with as many others.
BLOCK_SETS = 2000
#: Band widths that the recall report compares; each divides the signature evenly.
BAND_WIDTHS = (1, 2, 4, 5, 10, 20, 25, 50, 100)


def hash_params(n: int = N_HASHES, modulus: int = MODULUS) -> list[tuple[int, int]]:
    """The fixed hash family ``(a_i, b_i)``, i = 0..n-1:
    a_i = (48271*(i+1)^2 + 11) mod (modulus - 1) + 1 and
    b_i = (69621*(i+1) + 7) mod modulus."""
    return [
        ((48271 * (i + 1) ** 2 + 11) % (modulus - 1) + 1, (69621 * (i + 1) + 7) % modulus)
        for i in range(n)
    ]


# -------------------------------------------------------------------- sets

def encode_urls(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each request URL by its dictionary id; unknown URLs drop out.
    The join strategy is left to adaptive execution: it broadcasts the
    dictionary only when its measured size is small."""
    return requests.join(dictionary, "url").select("line_no", "user_id", "url_id")


def user_url_sets(encoded: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Distinct url ids per user (ascending), keeping users with at least
    ``min_items`` of them. Columns: user_id, url_ids, n_urls."""
    visits = encoded.select("user_id", "url_id").distinct()
    return (
        visits.groupBy("user_id")
        .agg(F.array_sort(F.collect_list("url_id")).alias("url_ids"))
        .select("user_id", "url_ids", F.size("url_ids").cast("int").alias("n_urls"))
        .where(F.col("n_urls") >= min_items)
    )


def _set_ids(sets: DataFrame) -> DataFrame:
    """Digest of each distinct set with its smallest user and number of users. Equal digests mean
    equal sets, so sets are told apart without moving or comparing whole arrays."""
    return sets.select("user_id", set_digest().alias("_digest")).groupBy("_digest").agg(
        F.min("user_id").alias("set_id"), F.count(F.lit(1)).alias("set_size")
    )


def set_digest() -> Column:
    """Digest of a set's ascending ``url_ids``."""
    return F.sha2(F.array_join("url_ids", ","), 256)


def set_members(sets: DataFrame) -> DataFrame:
    """Map every user to its distinct set: user_id, set_id, set_size, n_urls."""
    return sets.select("user_id", "n_urls", set_digest().alias("_digest")).join(_set_ids(sets), "_digest").select(
        "user_id", "set_id", "set_size", "n_urls"
    )


def distinct_sets(sets: DataFrame) -> DataFrame:
    """One row per distinct set, taken from its smallest user: url_ids, set_id, set_size, n_urls."""
    ids = _set_ids(sets).select(F.col("set_id").alias("user_id"), "set_size")
    return sets.join(ids, "user_id").select("url_ids", F.col("user_id").alias("set_id"), "set_size", "n_urls")


def identical_url_sets(members: DataFrame) -> DataFrame:
    """Users whose set equals at least one other user's set.
    Columns: user_id, group_id, group_size, n_urls."""
    return members.where(F.col("set_size") >= 2).select(
        "user_id", F.col("set_id").alias("group_id"),
        F.col("set_size").cast("bigint").alias("group_size"), "n_urls",
    )


# -------------------------------------------------------------- signatures

def minhash_signatures(
    items: DataFrame,
    key: str,
    params: list[tuple[int, int]] | None = None,
    modulus: int = MODULUS,
) -> DataFrame:
    """Signature per ``key`` from long-form ``(key, url_id)`` rows: slot i is the
    minimum of ``(a_i*x + b_i) mod modulus`` over the key's ids, on exact
    integers (``x`` is reduced first so the product fits in 64 bits). One
    ``min`` aggregate per slot, merged partially before the shuffle.
    Columns: key, signature (array<bigint>)."""
    params = params or hash_params(modulus=modulus)
    x = F.pmod(F.col("url_id"), F.lit(modulus))
    slots = [
        F.min(F.pmod(F.lit(a % modulus) * x + F.lit(b % modulus), F.lit(modulus))).alias(f"_h{i}")
        for i, (a, b) in enumerate(params)
    ]
    agg = items.groupBy(key).agg(*slots)
    return agg.select(key, F.array(*[F.col(f"_h{i}") for i in range(len(params))]).alias("signature"))


def set_signatures(dsets: DataFrame, params=None, modulus: int = MODULUS) -> DataFrame:
    """Signatures of distinct sets: set_id, signature."""
    long = dsets.select("set_id", F.explode("url_ids").alias("url_id"))
    return minhash_signatures(long, "set_id", params, modulus)


def lsh_bands(signatures: DataFrame, key: str, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Cut signatures into consecutive bands of ``rows`` slots; each band key is
    the sorted set of distinct values in the band, so order and repeats inside a
    band are ignored. Columns: key, band, band_key."""
    bands = signatures.select(key, F.posexplode(band_keys(F.col("signature"), rows)).alias("band", "band_key"))
    return bands.select(key, F.col("band").cast("int"), "band_key")


def band_keys(signature: Column, rows: int) -> Column:
    """The keys of a signature's bands of ``rows`` slots, in band order."""
    return F.transform(
        F.sequence(F.lit(0), (F.floor(F.size(signature) / rows) - 1).cast("int")),
        lambda b: F.array_sort(F.array_distinct(F.slice(signature, b * rows + 1, rows))),
    )


def _pairs_in_groups(rows: DataFrame, group: list[str], key: str, block_rows: int = BLOCK_SETS) -> DataFrame:
    """Every pair of different keys of each group, once: the group, _a and _b.

    A group's keys are dealt into blocks of about ``block_rows``, and each pair of blocks is
    joined under a key of its own, so a large group is spread over many tasks. Groups with
    one key leave before the join."""
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = rows.join(sizes, group).select(
        F.col(key).alias("_key"), *[F.col(g).alias(f"_g_{g}") for g in group], blocks.alias("_blocks"),
        F.pmod(F.xxhash64(key), blocks).cast("int").alias("_block"),
    )
    keys = [f"_g_{g}" for g in group]
    a = dealt.select(
        F.col("_key").alias("_a"), *keys, F.col("_block").alias("_i"),
        F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_j"),
    )
    b = dealt.select(
        F.col("_key").alias("_b"), *keys, F.explode(F.sequence(F.lit(0), "_block")).alias("_i"), F.col("_block").alias("_j"),
    )
    return a.join(b, [*keys, "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b")))


def candidate_set_pairs(set_bands: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Distinct pairs of distinct sets sharing a bucket (equal band and key):
    set_a < set_b, n_shared_bands. Large buckets are split into blocks."""
    return (
        _pairs_in_groups(set_bands, ["band", "band_key"], "set_id", block_sets)
        .groupBy(F.least("_a", "_b").alias("set_a"), F.greatest("_a", "_b").alias("set_b"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_shared_bands"))
    )


def pairs_with_index(new_bands: DataFrame, index: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Distinct pairs of a set of ``new_bands`` with another set of ``index`` (which holds the new
    ones too) sharing a bucket: set_a < set_b. A large bucket of the index is split into blocks,
    each compared by a task of its own."""
    bucket = ["band", "band_key"]
    blocks = index.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("_blocks"))
    blocks = blocks.join(new_bands.select(*bucket), bucket, "left_semi")
    dealt = index.join(blocks, bucket).select(
        *bucket, F.col("set_id").alias("_b"), F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int").alias("_block"))
    asking = new_bands.join(blocks, bucket).select(
        *bucket, F.col("set_id").alias("_a"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    return asking.join(dealt, [*bucket, "_block"]).where(F.col("_a") != F.col("_b")).select(
        F.least("_a", "_b").alias("set_a"), F.greatest("_a", "_b").alias("set_b")).distinct()


def _ordered_pair(u: Column, v: Column):
    return F.least(u, v).alias("user_a"), F.greatest(u, v).alias("user_b")


def expand_set_pairs(set_pairs: DataFrame, members: DataFrame, extra: list[str]) -> DataFrame:
    """User pairs of set pairs: every member of ``set_a`` with every member of
    ``set_b``, ordered as text. Carries the ``extra`` columns."""
    ma = members.select(F.col("set_id").alias("set_a"), F.col("user_id").alias("_ua"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("user_id").alias("_ub"))
    joined = set_pairs.join(ma, "set_a").join(mb, "set_b")
    return joined.select(*_ordered_pair(F.col("_ua"), F.col("_ub")), *extra)


def identical_user_pairs(members: DataFrame) -> DataFrame:
    """Pairs of different users with equal sets: user_a < user_b, and their set_id.
    A large crowd is split into blocks."""
    crowds = members.where(F.col("set_size") >= 2).select("set_id", "user_id")
    return _pairs_in_groups(crowds, ["set_id"], "user_id").select(
        F.least("_a", "_b").alias("user_a"), F.greatest("_a", "_b").alias("user_b"), F.col("_g_set_id").alias("set_id")
    )


def lsh_candidate_pairs(set_pairs: DataFrame, members: DataFrame, n_bands: int = 5) -> DataFrame:
    """Distinct user pairs sharing at least one bucket, with the number of bands
    shared; users with equal sets share all ``n_bands``.
    Columns: user_a, user_b, n_shared_bands."""
    cross = expand_set_pairs(set_pairs, members, ["n_shared_bands"])
    same = identical_user_pairs(members).select("user_a", "user_b", F.lit(n_bands).alias("n_shared_bands"))
    return cross.unionByName(same)


# ----------------------------------------------------------------- scoring

def score_set_pairs(set_pairs: DataFrame, dsets: DataFrame) -> DataFrame:
    """Exact intersection and union sizes and Jaccard similarity of set pairs.
    Adds n_common, n_union, similarity, and the sizes size_a, size_b."""
    sa = dsets.select(F.col("set_id").alias("set_a"), F.col("url_ids").alias("_ia"), F.col("set_size").alias("size_a"))
    sb = dsets.select(F.col("set_id").alias("set_b"), F.col("url_ids").alias("_ib"), F.col("set_size").alias("size_b"))
    j = set_pairs.join(sa, "set_a").join(sb, "set_b")
    common = F.size(F.array_intersect("_ia", "_ib")).cast("bigint")
    return j.select(
        *[c for c in set_pairs.columns],
        "size_a",
        "size_b",
        common.alias("n_common"),
        (F.size("_ia") + F.size("_ib") - common).cast("bigint").alias("n_union"),
    ).withColumn("similarity", F.col("n_common") / F.col("n_union"))


def candidate_jaccard(scored_set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Exact Jaccard of every candidate user pair; equal sets score -1.
    Columns: user_a, user_b, n_common, n_union, similarity."""
    cross = expand_set_pairs(scored_set_pairs, members, ["n_common", "n_union", "similarity"])
    dup_sizes = members.select("set_id", F.col("n_urls").cast("bigint").alias("_n")).distinct()
    same = (
        identical_user_pairs(members)
        .join(dup_sizes, "set_id")
        .select("user_a", "user_b", F.col("_n").alias("n_common"), F.col("_n").alias("n_union"),
                F.lit(IDENTICAL_SCORE).alias("similarity"))
    )
    return cross.unionByName(same)


def _members_by_place(members: DataFrame, n: int) -> DataFrame:
    """The ``n`` members of each set with the largest ids: set_id, user_id, place (from 1)."""
    largest_first = Window.partitionBy("set_id").orderBy(F.desc("user_id"))
    return members.select("set_id", "user_id", F.row_number().over(largest_first).alias("place")).where(F.col("place") <= n)


def _top_pairs_between_sets(set_pairs: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The user pairs of each set pair that can be among its ``k`` largest. A pair
    whose members hold places i and j is below the i*j - 1 pairs of larger members."""
    largest = _members_by_place(members, k)
    a = largest.select(F.col("set_id").alias("set_a"), F.col("user_id").alias("_ua"), F.col("place").alias("_i"))
    b = largest.select(F.col("set_id").alias("set_b"), F.col("user_id").alias("_ub"), F.col("place").alias("_j"))
    joined = set_pairs.join(a, "set_a").join(b, "set_b").where(F.col("_i") * F.col("_j") <= k)
    return joined.select(*_ordered_pair(F.col("_ua"), F.col("_ub")), "similarity")


def _top_pairs_within_sets(members: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest pairs of users with equal sets, for each set. They lie among
    the n members with the largest ids, n(n-1)/2 being ``k`` or just above."""
    largest = _members_by_place(members, math.ceil((1 + math.sqrt(1 + 8 * k)) / 2))
    a = largest.select("set_id", F.col("user_id").alias("user_a"))
    b = largest.select("set_id", F.col("user_id").alias("user_b"))
    return a.join(b, "set_id").where(F.col("user_a") < F.col("user_b")).select(
        "user_a", "user_b", F.lit(IDENTICAL_SCORE).alias("similarity")
    )


def top_user_pairs(
    scored_set_pairs: DataFrame, members: DataFrame, k: int = 1000, include_identical: bool = True
) -> DataFrame:
    """The ``k`` largest ``(similarity, user_a, user_b)`` tuples, compared in that
    order, all descending, over user pairs of scored set pairs (plus identical
    pairs at -1 when ``include_identical``).

    Set pairs are expanded to user pairs only down to the similarity at which
    the running count of user pairs first reaches ``k``; that cut is computed
    from at most ``k`` set pairs, so a huge group below the cut is never
    expanded. Of the sets above it, only members whose ids are large enough for
    the top ``k`` are paired. Columns: similarity, user_a, user_b.
    """
    weights = scored_set_pairs.select(
        "set_a", "set_b", "similarity", (F.col("size_a") * F.col("size_b")).alias("_pairs")
    )
    if include_identical:
        dup = members.where(F.col("set_size") >= 2).select("set_id", "set_size").distinct()
        weights = weights.unionByName(
            dup.select(
                F.col("set_id").alias("set_a"),
                F.col("set_id").alias("set_b"),
                F.lit(IDENTICAL_SCORE).alias("similarity"),
                (F.col("set_size") * (F.col("set_size") - 1) / 2).cast("bigint").alias("_pairs"),
            )
        )
    head = weights.orderBy(F.desc("similarity"), F.desc("set_a"), F.desc("set_b")).limit(k)
    running = head.withColumn(
        "_cum",
        F.sum("_pairs").over(
            Window.orderBy(F.desc("similarity"), F.desc("set_a"), F.desc("set_b")).rowsBetween(
                Window.unboundedPreceding, 0
            )
        ),
    )
    cut = running.where(F.col("_cum") >= k).agg(F.max("similarity"))
    kept = weights.where(F.col("similarity") >= F.coalesce(cut.scalar(), F.lit(-10.0)))
    cross = kept.where(F.col("set_a") != F.col("set_b"))
    users = _top_pairs_between_sets(cross, members, k)
    if include_identical:
        same_sets = kept.where(F.col("set_a") == F.col("set_b")).select(F.col("set_a").alias("set_id"))
        users = users.unionByName(_top_pairs_within_sets(members.join(same_sets, "set_id", "left_semi"), k))
    return users.orderBy(F.desc("similarity"), F.desc("user_a"), F.desc("user_b")).limit(k).select(
        "similarity", "user_a", "user_b"
    )


# ------------------------------------------------------- recommendations

def set_recommendations(set_pairs: DataFrame, dsets: DataFrame) -> DataFrame:
    """What the users of each distinct set could visit next: ids that partner sets hold
    and the set lacks. Every user behind a partner set counts as one partner, so a crowd
    with equal sets is compared once. Columns: set_id, url_id, n_partners, score (the
    similarity summed over those partners)."""
    side = lambda s: dsets.select(F.col("set_id").alias(f"set_{s}"), F.col("url_ids").alias(f"_{s}"), F.col("set_size").alias(f"size_{s}"))
    pairs = set_pairs.select("set_a", "set_b").join(side("a"), "set_a").join(side("b"), "set_b")
    common = F.size(F.array_intersect("_a", "_b"))
    lacks = lambda own, other: F.struct(
        F.col(f"set_{own}").alias("set_id"), F.col(f"size_{other}").alias("n"), F.array_except(f"_{other}", f"_{own}").alias("url_ids")
    )
    return (
        pairs.select((common / (F.size("_a") + F.size("_b") - common)).alias("similarity"), F.inline(F.array(lacks("a", "b"), lacks("b", "a"))))
        .select("set_id", "n", (F.col("n") * F.col("similarity")).alias("score"), F.explode("url_ids").alias("url_id"))
        .groupBy("set_id", "url_id").agg(F.sum("n").alias("n_partners"), F.sum("score").alias("score"))
    )


def user_recommendations(recommended: DataFrame, members: DataFrame) -> DataFrame:
    """The recommendations of each set, given to all of its users.
    Columns: user_id, url_id, n_partners, score."""
    return members.select("user_id", "set_id").join(recommended, "set_id").drop("set_id")


# ------------------------------------------------------------ estimates

def sketch_estimates(set_pairs: DataFrame, dsets: DataFrame, n_slots: int = 256) -> DataFrame:
    """Jaccard estimate of each set pair from MinHash sketches alone: the share
    of equal slots among ``n_slots`` independent 64-bit hashes (standard error
    at most 0.5/sqrt(n_slots)). Equal sets give exactly 1.
    Columns: set_a, set_b, estimate."""
    long = dsets.select("set_id", F.explode("url_ids").alias("url_id"))
    slots = [F.min(F.xxhash64("url_id", F.lit(i))).alias(f"_m{i}") for i in range(n_slots)]
    sketch = long.groupBy("set_id").agg(*slots).select(
        "set_id", F.array(*[F.col(f"_m{i}") for i in range(n_slots)]).alias("sketch")
    )
    sa = sketch.select(F.col("set_id").alias("set_a"), F.col("sketch").alias("_sa"))
    sb = sketch.select(F.col("set_id").alias("set_b"), F.col("sketch").alias("_sb"))
    equal = F.aggregate(
        F.zip_with("_sa", "_sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    return set_pairs.join(sa, "set_a").join(sb, "set_b").select(
        "set_a", "set_b", (equal / F.lit(float(n_slots))).alias("estimate")
    )


# ------------------------------------------------- exact similarity join

_EPS = 1e-9


def token_frequencies(dsets: DataFrame) -> DataFrame:
    """Number of distinct sets holding each url id: url_id, df."""
    return dsets.select(F.explode("url_ids").alias("url_id")).groupBy("url_id").agg(
        F.count(F.lit(1)).alias("df")
    )


def _rarest_first(dsets: DataFrame) -> DataFrame:
    """Each set's ids with their frequencies, rarest first: set_id, n_urls, ordered."""
    return (
        dsets.select("set_id", "n_urls", F.explode("url_ids").alias("url_id"))
        .join(token_frequencies(dsets), "url_id")
        .groupBy("set_id", "n_urls")
        .agg(F.array_sort(F.collect_list(F.struct("df", "url_id"))).alias("ordered"))
    )


def prefix_tokens(dsets: DataFrame, threshold: float) -> DataFrame:
    """Each set's prefix under the global order (rarest ids first): the first
    ``n - ceil(t*n) + 1`` ids of a set of size ``n``. Two sets with Jaccard at
    least ``t`` always share an id of their prefixes. ``t = 0`` keeps every id.
    Columns: set_id, url_id, n_urls, place (of the id in that order, from 0)."""
    keep = F.col("n_urls") - F.ceil(F.col("n_urls") * F.lit(float(threshold)) - F.lit(_EPS)) + 1
    return _rarest_first(dsets).select(
        "set_id", "n_urls", F.posexplode(F.slice("ordered", 1, F.least(keep, F.col("n_urls")).cast("int"))).alias("place", "_t")
    ).select("set_id", F.col("_t.url_id").alias("url_id"), "n_urls", "place")


def rare_id_pairs(dsets: DataFrame, n_ids: int = 3) -> DataFrame:
    """Some pairs of sets that share an id: each set with the smallest set holding one of its
    ``n_ids`` rarest shared ids. No id, however popular, gives more pairs than it has sets.
    Columns: set_a, set_b."""
    shared = F.slice(F.filter("ordered", lambda t: t["df"] > 1), 1, n_ids)
    tokens = _rarest_first(dsets).select("set_id", F.explode(shared).alias("_t")).select("set_id", F.col("_t.url_id").alias("url_id"))
    first = tokens.groupBy("url_id").agg(F.min("set_id").alias("_first"))
    return tokens.join(first, "url_id").where("set_id != _first").select(
        F.least("set_id", "_first").alias("set_a"), F.greatest("set_id", "_first").alias("set_b")
    ).distinct()


def exact_similar_set_pairs(dsets: DataFrame, threshold: float) -> DataFrame:
    """All pairs of distinct sets with Jaccard at least ``threshold`` (``0``
    means sharing at least one id), by prefix filtering plus a size filter,
    then exact verification. Columns as ``score_set_pairs``.

    Ids stand in one order in all sets, so the places of a common id limit how many
    more can follow it. Pairs that cannot reach the threshold leave before their
    sets are fetched."""
    pre = prefix_tokens(dsets, threshold)
    a = pre.select(F.col("set_id").alias("set_a"), "url_id", F.col("n_urls").alias("_na"), F.col("place").alias("_i"))
    b = pre.select(F.col("set_id").alias("set_b"), "url_id", F.col("n_urls").alias("_nb"), F.col("place").alias("_j"))
    t = F.lit(float(threshold))
    after = F.least(F.col("_na") - F.col("_i"), F.col("_nb") - F.col("_j")) - 1
    enough = lambda common, total: common * (1 + t) >= total * t - F.lit(_EPS)
    total = F.col("_na") + F.col("_nb")
    cand = (
        a.join(b, "url_id")
        .where(
            (F.col("set_a") < F.col("set_b"))
            & (F.col("_nb") >= F.col("_na") * t - F.lit(_EPS))
            & (F.col("_na") >= F.col("_nb") * t - F.lit(_EPS))
            & enough(F.least("_i", "_j") + 1 + after, total)
        )
        .groupBy("set_a", "set_b")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(after).alias("_after"), F.first(total).alias("_total"))
        .where(enough(F.col("_n") + F.col("_after"), F.col("_total")))
        .select("set_a", "set_b")
    )
    scored = score_set_pairs(cand, dsets)
    return scored.where((F.col("n_common") > 0) & (F.col("similarity") >= t))


def exact_top_user_pairs(dsets: DataFrame, members: DataFrame, candidates: DataFrame, k: int, first_threshold: float = 0.5) -> DataFrame:
    """Exact top ``k`` non-identical user pairs over all pairs sharing an id.

    The k-th best similarity of any pairs is a bound that the result cannot fall below, and it
    rises as better pairs are found: first those of ``candidates`` (set_a, set_b) and of sets with
    a rare id in common, then all pairs above ``first_threshold`` if the bound is lower. One exact
    join at the bound then finds every pair that can matter, so popular ids are joined only as far
    as the bound asks. Only if those pairs number less than ``k``, which takes fewer than about
    2k overlapping sets, all pairs that share an id are listed. Columns: similarity, user_a, user_b."""
    dsets = dsets.checkpoint()
    known = candidates.select("set_a", "set_b").unionByName(rare_id_pairs(dsets)).distinct()
    known = score_set_pairs(known, dsets).checkpoint()
    bound = kth_candidate_similarity(known, k)
    if 0 < bound < first_threshold:
        close = exact_similar_set_pairs(dsets, first_threshold).checkpoint()
        found = known.where(F.col("similarity") < first_threshold).unionByName(close)
        bound = max(bound, kth_candidate_similarity(found, k))
    return top_user_pairs(exact_similar_set_pairs(dsets, bound).checkpoint(), members, k, include_identical=False)


def kth_candidate_similarity(scored_set_pairs: DataFrame, k: int) -> float:
    """Similarity at which the best non-identical candidate user pairs first
    number ``k`` (0 when there are fewer): a lower bound on the exact k-th best
    similarity, since candidates are a subset of all pairs."""
    head = scored_set_pairs.select(
        "similarity", (F.col("size_a") * F.col("size_b")).alias("_pairs"), "set_a", "set_b"
    ).orderBy(F.desc("similarity"), F.desc("set_a"), F.desc("set_b")).limit(k)
    running = head.withColumn(
        "_cum", F.sum("_pairs").over(Window.orderBy(F.desc("similarity"), F.desc("set_a"), F.desc("set_b"))
                                     .rowsBetween(Window.unboundedPreceding, 0))
    )
    value = running.where(F.col("_cum") >= k).agg(F.max("similarity")).first()[0]
    return float(value) if value is not None else 0.0


# ------------------------------------------------------------ LSH tuning

def lsh_recall(
    dsets: DataFrame, signatures: DataFrame, threshold: float = 0.5, widths: Sequence[int] = BAND_WIDTHS
) -> DataFrame:
    """How many of the truly similar user pairs share a bucket, for each band width.

    All pairs of unequal sets with Jaccard at least ``threshold`` are counted, in
    steps of five percent. ``bucket_pairs`` is the width's cost: the user pairs of
    all its buckets. Columns: rows_per_band, from_percent, n_pairs, n_found,
    recall, bucket_pairs."""
    of = lambda side: signatures.select(F.col("set_id").alias(f"set_{side}"), F.col("signature").alias(f"_{side}"))
    pairs = exact_similar_set_pairs(dsets, threshold).join(of("a"), "set_a").join(of("b"), "set_b")
    meets = lambda width: F.exists(
        F.zip_with(band_keys(F.col("_a"), width), band_keys(F.col("_b"), width), lambda x, y: x == y), lambda same: same
    )
    found = F.array(*[F.struct(F.lit(w).alias("rows_per_band"), meets(w).alias("found")) for w in widths])
    n_users = F.col("size_a") * F.col("size_b")
    recall = (
        pairs.select(n_users.alias("n"), F.expr("cast(5 * (20 * n_common div n_union) as int)").alias("from_percent"), F.inline(found))
        .groupBy("rows_per_band", "from_percent")
        .agg(F.sum("n").alias("n_pairs"), F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)).alias("n_found"))
    )
    keys = F.concat(*[
        F.transform(band_keys(F.col("signature"), w), lambda key, band: F.struct(F.lit(w).alias("rows_per_band"), band.alias("band"), key.alias("key")))
        for w in widths
    ])
    costs = (
        signatures.join(dsets.select("set_id", "set_size"), "set_id").select("set_size", F.inline(keys))
        .groupBy("rows_per_band", "band", "key").agg(F.sum("set_size").alias("m"))
        .groupBy("rows_per_band").agg(F.sum(F.expr("m * (m - 1) div 2")).alias("bucket_pairs"))
    )
    return recall.join(costs, "rows_per_band").select(
        "rows_per_band", "from_percent", "n_pairs", "n_found", (F.col("n_found") / F.col("n_pairs")).alias("recall"), "bucket_pairs"
    )
