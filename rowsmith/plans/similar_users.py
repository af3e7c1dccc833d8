"""Similar web users: MinHash-LSH candidates over visited URL-id sets, scored by
exact Jaccard, plus exact, grouping and estimating variants."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import similarity as S
from rowsmith.operators.components import connected_components
from rowsmith.plans import inputs
from rowsmith.plans.sql_common import REQUESTS_CTE, with_ctes
from rowsmith.session import stored


@dataclass
class SimilarityPlan:
    """Lazy stages of the similarity job, built once and shared by its results."""

    sets: DataFrame
    members: DataFrame
    dsets: DataFrame
    signatures: DataFrame
    bands: DataFrame
    set_pairs: DataFrame

    @classmethod
    def build(cls, requests: DataFrame, dictionary: DataFrame, min_items: int = S.MIN_ITEMS,
              materialize: bool = True) -> "SimilarityPlan":
        """Stages from raw requests. With ``materialize`` the per-user sets are
        checkpointed to the shared checkpoint folder first: every later stage
        reads them several times, and the log parse behind them is the costly
        part."""
        sets = S.user_url_sets(S.encode_urls(requests, dictionary), min_items)
        if materialize:
            sets = sets.checkpoint()
        members = S.set_members(sets)
        dsets = S.distinct_sets(sets)
        signatures = S.set_signatures(dsets)
        bands = S.lsh_bands(signatures, "set_id")
        set_pairs = S.candidate_set_pairs(bands)
        return cls(sets, members, dsets, signatures, bands, set_pairs)

    def scored(self) -> DataFrame:
        return S.score_set_pairs(self.set_pairs, self.dsets)

    def user_signatures(self) -> DataFrame:
        return self.members.join(
            self.signatures.withColumnRenamed("set_id", "_sid"), F.col("set_id") == F.col("_sid")
        ).select("user_id", "signature")

    def user_bands(self) -> DataFrame:
        return self.members.join(
            self.bands.withColumnRenamed("set_id", "_sid"), F.col("set_id") == F.col("_sid")
        ).select("user_id", "band", "band_key")

    def candidate_pairs(self) -> DataFrame:
        return S.lsh_candidate_pairs(self.set_pairs, self.members)

    def jaccard(self) -> DataFrame:
        return S.candidate_jaccard(self.scored(), self.members)

    def top(self, k: int = 1000) -> DataFrame:
        """Top ``k`` candidate pairs; the scored set pairs feed both the cut and
        the expansion, so they are checkpointed once."""
        return S.top_user_pairs(self.scored().checkpoint(), self.members, k)

    def exact_top(self, k: int = 1000) -> DataFrame:
        """Exact top ``k`` non-identical pairs over all pairs; the LSH candidates give the first bound."""
        return S.exact_top_user_pairs(self.dsets, self.members, self.set_pairs, k)

    def estimates(self) -> DataFrame:
        est = S.sketch_estimates(self.set_pairs, self.dsets)
        cross = S.expand_set_pairs(est, self.members, ["estimate"])
        same = S.identical_user_pairs(self.members).select("user_a", "user_b", F.lit(1.0).alias("estimate"))
        return cross.unionByName(same)

    def recommendations(self) -> DataFrame:
        return S.user_recommendations(S.set_recommendations(self.set_pairs, self.dsets), self.members)

    def groups(self) -> DataFrame:
        """Connected components of the candidate graph, over users."""
        comp = connected_components(
            self.dsets.select(F.col("set_id").alias("id")),
            self.set_pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst")),
        )
        with_users = self.members.join(comp.withColumnRenamed("id", "set_id"), "set_id")
        sizes = with_users.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
        return (
            with_users.join(sizes, "component")
            .where(F.col("group_size") >= 2)
            .select("user_id", F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))
        )


def plan_from_tables(spark: SparkSession, root: str) -> SimilarityPlan:
    return SimilarityPlan.build(inputs.request_urls(spark, root), inputs.url_dictionary(spark, root))


def read_request_urls_job(spark, root):
    return inputs.request_urls(spark, root)


def read_url_dictionary_job(spark, root):
    return inputs.url_dictionary(spark, root)


def url_dictionary_conflicts_job(spark, root):
    from rowsmith.sources.lines import url_dictionary_conflicts

    return url_dictionary_conflicts(inputs.dictionary_lines(spark, root))


def encode_urls_job(spark, root):
    return S.encode_urls(inputs.request_urls(spark, root), inputs.url_dictionary(spark, root))


def user_url_sets_job(spark, root):
    return plan_from_tables(spark, root).sets


def minhash_signatures_job(spark, root):
    return plan_from_tables(spark, root).user_signatures()


def lsh_bands_job(spark, root):
    return plan_from_tables(spark, root).user_bands()


def lsh_candidate_pairs_job(spark, root):
    return plan_from_tables(spark, root).candidate_pairs()


def candidate_jaccard_job(spark, root):
    return plan_from_tables(spark, root).jaccard()


def similar_users_job(spark, root):
    return plan_from_tables(spark, root).top(1000)


def exact_top_similar_pairs_job(spark, root):
    return plan_from_tables(spark, root).exact_top(1000)


def identical_url_sets_job(spark, root):
    return S.identical_url_sets(plan_from_tables(spark, root).members)


def similarity_estimates_job(spark, root):
    return plan_from_tables(spark, root).estimates()


def url_recommendations_job(spark, root):
    return plan_from_tables(spark, root).recommendations()


def near_duplicate_user_groups_job(spark, root):
    return plan_from_tables(spark, root).groups()


def lsh_recall_report_job(spark, root):
    plan = plan_from_tables(spark, root)
    return S.lsh_recall(plan.dsets, stored(plan.signatures, "signatures"))


# ------------------------------------------------- reference SQL (DuckDB)

READ_REQUEST_URLS_SQL = with_ctes(REQUESTS_CTE) + "SELECT * FROM request_urls"

READ_URL_DICTIONARY_SQL = with_ctes(REQUESTS_CTE) + "SELECT * FROM dictionary"

URL_DICTIONARY_CONFLICTS_SQL = with_ctes(REQUESTS_CTE) + """
SELECT url, CAST(len(ids) AS BIGINT) AS n_ids, ids[-1] AS kept_id, ids[1:len(ids) - 1] AS other_ids
FROM (SELECT url, list_sort(list(DISTINCT url_id)) AS ids FROM dictionary_entries
      WHERE url_id IS NOT NULL GROUP BY url)
WHERE len(ids) >= 2"""

ENCODE_URLS_SQL = with_ctes(REQUESTS_CTE) + "SELECT * FROM encoded"

USER_URL_SETS_SQL = with_ctes(REQUESTS_CTE) + "SELECT * FROM user_sets"

_LSH_CTE = """
params AS (
  SELECT i, (48271 * (i + 1) * (i + 1) + 11) % 89996 + 1 AS a, (69621 * (i + 1) + 7) % 89997 AS b
  FROM range(100) t(i)
),
slot_mins AS (
  SELECT s.user_id, p.i, min((p.a * (x.url_id % 89997) + p.b) % 89997) AS h
  FROM user_sets s, unnest(s.url_ids) AS x(url_id), params p
  GROUP BY s.user_id, p.i
),
signatures AS (
  SELECT user_id, list(h ORDER BY i) AS signature FROM slot_mins GROUP BY user_id
),
bands AS (
  SELECT user_id, CAST(k AS INTEGER) AS band,
         list_sort(list_distinct(signature[20 * k + 1: 20 * k + 20])) AS band_key
  FROM signatures, range(5) t(k)
),
pairs AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(count(*) AS INTEGER) AS n_shared_bands
  FROM bands a JOIN bands b ON a.band = b.band AND a.band_key = b.band_key AND a.user_id < b.user_id
  GROUP BY a.user_id, b.user_id
),
scored AS (
  SELECT p.user_a, p.user_b, CAST(len(list_intersect(sa.url_ids, sb.url_ids)) AS BIGINT) AS n_common,
         CAST(len(sa.url_ids) + len(sb.url_ids) - len(list_intersect(sa.url_ids, sb.url_ids)) AS BIGINT) AS n_union,
         sa.url_ids = sb.url_ids AS same
  FROM pairs p JOIN user_sets sa ON p.user_a = sa.user_id JOIN user_sets sb ON p.user_b = sb.user_id
),
jaccard AS (
  SELECT user_a, user_b, n_common, n_union,
         CASE WHEN same THEN -1.0 ELSE n_common / n_union END AS similarity
  FROM scored
)"""

MINHASH_SIGNATURES_SQL = with_ctes(REQUESTS_CTE, _LSH_CTE) + "SELECT * FROM signatures"

LSH_BANDS_SQL = with_ctes(REQUESTS_CTE, _LSH_CTE) + "SELECT * FROM bands"

LSH_CANDIDATE_PAIRS_SQL = with_ctes(REQUESTS_CTE, _LSH_CTE) + "SELECT * FROM pairs"

CANDIDATE_JACCARD_SQL = with_ctes(REQUESTS_CTE, _LSH_CTE) + "SELECT * FROM jaccard"

SIMILAR_USERS_SQL = with_ctes(REQUESTS_CTE, _LSH_CTE) + (
    "SELECT similarity, user_a, user_b FROM jaccard "
    "ORDER BY similarity DESC, user_a DESC, user_b DESC LIMIT 1000"
)

EXACT_TOP_SIMILAR_PAIRS_SQL = with_ctes(REQUESTS_CTE) + """
, visits AS (SELECT s.user_id, x.url_id FROM user_sets s, unnest(s.url_ids) AS x(url_id)),
overlap AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common
  FROM visits a JOIN visits b ON a.url_id = b.url_id AND a.user_id < b.user_id
  GROUP BY a.user_id, b.user_id
)
SELECT o.n_common / (sa.n_urls + sb.n_urls - o.n_common) AS similarity, o.user_a, o.user_b
FROM overlap o JOIN user_sets sa ON o.user_a = sa.user_id JOIN user_sets sb ON o.user_b = sb.user_id
WHERE sa.url_ids <> sb.url_ids
ORDER BY similarity DESC, user_a DESC, user_b DESC LIMIT 1000"""

URL_RECOMMENDATIONS_SQL = with_ctes(REQUESTS_CTE, _LSH_CTE) + """
, partners AS (
  SELECT user_a AS user_id, user_b AS partner, n_common / n_union AS j FROM scored
  UNION ALL SELECT user_b, user_a, n_common / n_union FROM scored
)
SELECT p.user_id, x.url_id, count(*) AS n_partners, sum(p.j) AS score
FROM partners p JOIN user_sets own ON own.user_id = p.user_id JOIN user_sets other ON other.user_id = p.partner,
     unnest(other.url_ids) AS x(url_id)
WHERE NOT list_contains(own.url_ids, x.url_id)
GROUP BY p.user_id, x.url_id"""

IDENTICAL_URL_SETS_SQL = with_ctes(REQUESTS_CTE) + """
SELECT s.user_id, g.group_id, g.group_size, s.n_urls
FROM user_sets s JOIN (SELECT url_ids, min(user_id) AS group_id, count(*) AS group_size
                       FROM user_sets GROUP BY url_ids HAVING count(*) >= 2) g
  ON s.url_ids = g.url_ids"""

LSH_RECALL_REPORT_SQL = with_ctes(REQUESTS_CTE, _LSH_CTE) + """
, visits AS (SELECT s.user_id, x.url_id FROM user_sets s, unnest(s.url_ids) AS x(url_id)),
overlap AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common
  FROM visits a JOIN visits b ON a.url_id = b.url_id AND a.user_id < b.user_id
  GROUP BY a.user_id, b.user_id
),
close_pairs AS (
  SELECT user_a, user_b, CAST(5 * (20 * n_common // (sa.n_urls + sb.n_urls - n_common)) AS INTEGER) AS from_percent
  FROM overlap o JOIN user_sets sa ON o.user_a = sa.user_id JOIN user_sets sb ON o.user_b = sb.user_id
  WHERE sa.url_ids <> sb.url_ids AND 2 * n_common >= sa.n_urls + sb.n_urls - n_common
),
width_bands AS (
  SELECT user_id, w.r, k, list_sort(list_distinct(signature[w.r * k + 1: w.r * k + w.r])) AS band_key
  FROM signatures, (SELECT unnest([1, 2, 4, 5, 10, 20, 25, 50, 100]) AS r) w, range(100) t(k)
  WHERE k < 100 // w.r
),
found AS (
  SELECT DISTINCT a.r, c.user_a, c.user_b
  FROM close_pairs c JOIN width_bands a ON a.user_id = c.user_a
  JOIN width_bands b ON b.user_id = c.user_b AND a.r = b.r AND a.k = b.k AND a.band_key = b.band_key
),
costs AS (
  SELECT r, CAST(sum(m * (m - 1) // 2) AS BIGINT) AS bucket_pairs
  FROM (SELECT r, k, band_key, count(*) AS m FROM width_bands GROUP BY r, k, band_key) GROUP BY r
)
SELECT costs.r AS rows_per_band, c.from_percent, count(*) AS n_pairs, count(f.user_a) AS n_found,
       count(f.user_a) / count(*) AS recall, costs.bucket_pairs
FROM close_pairs c CROSS JOIN costs
LEFT JOIN found f ON f.r = costs.r AND f.user_a = c.user_a AND f.user_b = c.user_b
GROUP BY costs.r, c.from_percent, costs.bucket_pairs"""
