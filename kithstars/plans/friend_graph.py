"""Count, data quality and similarity queries over the stored friend lists."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.graph import (
    distance,
    lists,
    mutual_counts,
    quality,
    similarity,
    triangles,
)
from kithstars.plans import common_sql as sql
from kithstars.plans.inputs import load_friend_graph
from kithstars.sources.scratch import tidy
from kithstars.sources.tables import load
from kithstars.sources.text import parse_adjacency_records


@tidy
def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one undirected edge per linked pair, with a flag for each direction."""
    return lists.build_undirected_edges(
        lists.explode_friend_lists(load(spark, data_dir, "friend_lists"))
    )


FRIEND_EDGES_SQL = f"""WITH {sql.LINKS}
SELECT coalesce(x.user_id, y.friend_id) AS user_a, coalesce(x.friend_id, y.user_id) AS user_b,
       x.user_id IS NOT NULL AS a_lists_b, y.user_id IS NOT NULL AS b_lists_a,
       a_lists_b AND b_lists_a AS reciprocal
FROM links x FULL JOIN links y ON x.user_id = y.friend_id AND x.friend_id = y.user_id
WHERE user_a < user_b"""


@tidy
def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree, in-degree and reciprocal friend count of each user ID."""
    return quality.compute_user_degrees(load(spark, data_dir, "friend_lists"))


USER_DEGREES_SQL = f"""WITH {sql.FRIENDS}
SELECT id AS user_id, id IN (SELECT user_id FROM users) AS has_row,
       (SELECT count(*) FROM links l WHERE l.user_id = id AND l.friend_id <> id) AS n_listed,
       (SELECT count(*) FROM links l WHERE l.friend_id = id AND l.user_id <> id) AS n_listed_by,
       (SELECT count(*) FROM friends f WHERE f.user_id = id) AS n_friends
FROM (SELECT user_id AS id FROM users UNION SELECT friend_id FROM links)"""


@tidy
def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of friend list sizes and the candidate pair count per size."""
    return quality.compute_degree_distribution(load(spark, data_dir, "friend_lists"))


DEGREE_DISTRIBUTION_SQL = f"""WITH {sql.LINKS}
SELECT list_size, count(*) AS n_users,
       (sum(count(*)) OVER (ORDER BY list_size DESC))::BIGINT AS n_users_at_least,
       count(*) * list_size * (list_size - 1) // 2 AS n_list_pairs
FROM (SELECT count(friend_id) AS list_size
      FROM users LEFT JOIN links USING (user_id) GROUP BY user_id)
GROUP BY list_size"""


@tidy
def friend_graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose lists have extra rows, nulls, duplicates, unknown IDs or one-way links."""
    return quality.audit_friend_lists(load(spark, data_dir, "friend_lists"))


FRIEND_GRAPH_AUDIT_SQL = f"""WITH {sql.LINKS}
SELECT * FROM (
    SELECT user_id, 'extra_rows' AS issue, count(*) - 1 AS n_cases
    FROM friend_lists WHERE user_id IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT user_id, 'null_entries', count(*) - count(friend_id) FROM entries GROUP BY 1
    UNION ALL
    SELECT user_id, 'repeated_entries', count(friend_id) - count(DISTINCT friend_id)
    FROM entries GROUP BY 1
    UNION ALL
    SELECT user_id, 'self_listed', 1 FROM links WHERE user_id = friend_id
    UNION ALL
    SELECT user_id, if(friend_id IN (SELECT user_id FROM users), 'one_way', 'unknown_ids'), count(*)
    FROM (SELECT * FROM links EXCEPT SELECT friend_id, user_id FROM links) GROUP BY 1, 2
) WHERE n_cases > 0"""


@tidy
def friend_graph_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed in the adjacency export relative to the stored graph."""
    exported_lists = lists.to_friend_lists(
        parse_adjacency_records(load(spark, data_dir, "adjacency_lines"))
    )
    return quality.diff_links(load(spark, data_dir, "friend_lists"), exported_lists)


FRIEND_GRAPH_DIFF_SQL = f"""WITH {sql.LINKS}, {sql.TEXT_LINKS}
SELECT user_id, friend_id, 'added' AS change_kind
FROM text_links ANTI JOIN links USING (user_id, friend_id)
UNION ALL
SELECT user_id, friend_id, 'removed' FROM links ANTI JOIN text_links USING (user_id, friend_id)"""


@tidy
def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for each pair that appears in the same list or is directly linked."""
    sorted_lists = lists.build_sorted_lists(load(spark, data_dir, "friend_lists"))
    return mutual_counts.with_pair_score(
        mutual_counts.compute_pair_counts(sorted_lists)
    )


PAIR_COUNTS_SQL = (
    f"WITH {sql.LINKS} SELECT * FROM {sql.candidate_pair_counts_sql('links')}"
)


@tidy
def approx_top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten pairs with exact mutual friend counts that no other pair exceeds by over 20%."""
    links = lists.get_all_links(load(spark, data_dir, "friend_lists"))
    top_pairs = mutual_counts.find_top_pairs(links, tolerance=0.2)
    return top_pairs.withColumnRenamed("mutual_count", "mutual_estimate")


@tidy
def top_pair_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mutual friends of the ten pairs that appear together in the most friend lists."""
    return mutual_counts.find_top_pair_mutual_friends(
        lists.get_all_links(load(spark, data_dir, "friend_lists"))
    )


TOP_PAIR_WITNESSES_SQL = f"""WITH {sql.LINKS}
SELECT user_a, user_b, x.user_id AS via_user, mutual_count,
       (SELECT count(*) = 2 FROM links back
        WHERE back.user_id IN (user_a, user_b) AND back.friend_id = x.user_id) AS listed_back
FROM (SELECT * FROM {sql.shared_list_counts_sql("links")}
      ORDER BY mutual_count DESC, user_a, user_b LIMIT 10)
JOIN links x ON x.friend_id = user_a
JOIN links y ON y.friend_id = user_b AND y.user_id = x.user_id"""


@tidy
def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten non-friends by mutual friend count."""
    return mutual_counts.friend_suggestions(load_friend_graph(spark, data_dir))


FRIEND_SUGGESTIONS_SQL = f"""WITH {sql.FRIENDS}
SELECT user_id, friend_id AS suggested_id, mutual_count,
       row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id)::INT AS place
FROM (SELECT x.user_id, y.friend_id, count(*) AS mutual_count
      FROM friends x JOIN friends y ON x.friend_id = y.user_id
      WHERE x.user_id <> y.friend_id GROUP BY ALL)
ANTI JOIN friends USING (user_id, friend_id)
QUALIFY place <= 10"""


@tidy
def tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each friendship's neighbourhood overlap, from 0 (local bridge) to 1 (all shared)."""
    return triangles.tie_strength(load_friend_graph(spark, data_dir))


TIE_STRENGTH_SQL = f"""WITH {sql.FRIENDS}
SELECT *, mutual_count / nullif(n_around, 0) AS overlap
FROM (SELECT f.user_id AS user_a, f.friend_id AS user_b,
             coalesce(c.mutual_count, 0) AS mutual_count,
             a.degree + b.degree - 2 - coalesce(c.mutual_count, 0) AS n_around
      FROM friends f
      JOIN degrees a ON a.user_id = f.user_id JOIN degrees b ON b.user_id = f.friend_id
      LEFT JOIN {sql.shared_list_counts_sql("friends")} c
        ON c.user_a = f.user_id AND c.user_b = f.friend_id
      WHERE f.user_id < f.friend_id)"""


@tidy
def mutual_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pairs per mutual friend count and the fraction that are friends."""
    return mutual_counts.compute_mutual_count_distribution(
        load_friend_graph(spark, data_dir)
    )


MUTUAL_COUNT_DISTRIBUTION_SQL = f"""WITH {sql.FRIENDS}
SELECT mutual_count, count(*) AS n_pairs, count(user_id) AS n_friend_pairs,
       count(user_id) / count(*) AS friend_share
FROM {sql.shared_list_counts_sql("friends")}
LEFT JOIN friends ON user_id = user_a AND friend_id = user_b GROUP BY ALL"""


@tidy
def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.clustering_coefficients(load_friend_graph(spark, data_dir))


CLUSTERING_COEFFICIENTS_SQL = f"""WITH {sql.FRIENDS}
SELECT user_id, degree AS n_friends, coalesce(n, 0) AS n_triangles,
       if(degree < 2, 0, n_triangles / (degree * (degree - 1) / 2)) AS coefficient
FROM degrees LEFT JOIN (
    SELECT x.user_id, count(*) AS n
    FROM friends x JOIN friends y ON x.user_id = y.user_id AND x.friend_id < y.friend_id
    JOIN friends z ON z.user_id = x.friend_id AND z.friend_id = y.friend_id
    GROUP BY ALL) USING (user_id)"""


@tidy
def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair by mutual friend count, Jaccard, Adamic-Adar and degree product."""
    requests = load(spark, data_dir, "pair_requests")
    return similarity.score_requests(requests, load_friend_graph(spark, data_dir))


PAIR_SIMILARITY_SQL = f"""WITH {sql.FRIENDS},
shared AS (
    SELECT request_id, count(*) AS n, sum(1 / ln(degree)) AS weight
    FROM pair_requests JOIN friends x ON x.user_id = user_1
    JOIN friends y ON y.user_id = user_2 AND y.friend_id = x.friend_id
    JOIN degrees d ON d.user_id = x.friend_id
    WHERE user_1 <> user_2 GROUP BY ALL)
SELECT request_id, coalesce(n, 0) AS mutual_count,
       coalesce(n / (a.degree + b.degree - n), 0) AS jaccard, coalesce(weight, 0) AS adamic_adar,
       coalesce(a.degree * b.degree, 0) AS degree_product
FROM pair_requests LEFT JOIN shared USING (request_id)
LEFT JOIN degrees a ON a.user_id = user_1 LEFT JOIN degrees b ON b.user_id = user_2
WHERE user_1 <> user_2"""


@tidy
def similar_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with near-duplicate lists of at least five friends, such as duplicate accounts."""
    return similarity.find_similar_lists(load_friend_graph(spark, data_dir))


SIMILAR_FRIEND_LISTS_SQL = f"""WITH {sql.FRIENDS}
SELECT user_a, user_b, mutual_count, mutual_count / (a.degree + b.degree - mutual_count) AS jaccard
FROM {sql.shared_list_counts_sql("friends")}
JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b
WHERE a.degree >= 5 AND b.degree >= 5
  AND 10 * mutual_count >= 7 * (a.degree + b.degree - mutual_count)"""


@tidy
def connection_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and number of shortest paths for each requested pair, up to three hops."""
    requests = load(spark, data_dir, "pair_requests")
    return distance.connection_degrees(requests, load_friend_graph(spark, data_dir))


CONNECTION_DEGREE_SQL = f"""WITH RECURSIVE {sql.FRIENDS},
walks AS (
    SELECT request_id, user_1 AS reached, user_2, 0 AS hops
    FROM pair_requests WHERE user_1 <> user_2
    UNION ALL
    SELECT request_id, friend_id, user_2, hops + 1
    FROM walks JOIN friends ON user_id = reached WHERE hops < 2),
shortest AS (
    SELECT request_id, hops + 1 AS length, count(*) AS n
    FROM walks JOIN friends ON user_id = reached AND friend_id = user_2 GROUP BY request_id, hops
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY hops) = 1)
SELECT request_id, length AS hops, coalesce(n, 0) AS n_paths
FROM pair_requests LEFT JOIN shortest USING (request_id) WHERE user_1 <> user_2"""
