"""CTEs and SQL fragments shared by the reference queries."""


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, or yields NULL if invalid."""
    return f"""CASE WHEN translate(trim({expr}, ' '), '0123456789+-.eE', '') = ''
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_categories_sql(expr: str) -> str:
    """Build SQL that parses a category list into its non-empty names, keeping duplicates."""
    return f"""CASE WHEN starts_with({expr}, 'List(') AND ends_with({expr}, ')')
        THEN list_filter(string_split({expr}[6:-2], ', '), lambda name: name <> '') ELSE [] END"""


def deduplicate_businesses_sql(table: str) -> str:
    """Build SQL that deduplicates ``table``, keeping the greatest row per ``business_id``."""
    return f"""(
    SELECT business_id, full_address, categories FROM {table} WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_id
        ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) = 1)"""


def shared_list_counts_sql(links_table: str) -> str:
    """Build SQL that counts the lists containing each pair of ids. Links must be distinct."""
    return f"""(
    SELECT x.friend_id AS user_a, y.friend_id AS user_b, count(*) AS mutual_count
    FROM {links_table} x JOIN {links_table} y ON x.user_id = y.user_id AND x.friend_id < y.friend_id
    GROUP BY ALL)"""


def candidate_pair_counts_sql(links_table: str) -> str:
    """Extend ``shared_list_counts_sql`` with ``pair_score`` and linked pairs that share no list."""
    return f"""(
    SELECT user_a, user_b, max(n) AS mutual_count, 2 * max(n) AS pair_score
    FROM (SELECT user_a, user_b, mutual_count AS n FROM {shared_list_counts_sql(links_table)}
          UNION ALL
          SELECT least(user_id, friend_id), greatest(user_id, friend_id), 0
          FROM {links_table} WHERE user_id <> friend_id)
    GROUP BY ALL)"""


ADJACENCY_RECORDS = """adjacency_records AS (
    SELECT split_part(line_text, chr(9), 1) AS user_id,
           split_part(line_text, chr(9), 2) AS list_text
    FROM adjacency_lines WHERE split_part(line_text, chr(9), 1) <> '')"""

TEXT_LINKS = f"""{ADJACENCY_RECORDS},
text_links AS (
    SELECT user_id, friend_id, min(nth) AS nth, count(*) OVER (PARTITION BY user_id) AS list_size
    FROM (SELECT user_id, unnest(ids) AS friend_id, generate_subscripts(ids, 1) AS nth
          FROM (SELECT user_id,
                       string_split(string_agg(list_text, ',' ORDER BY list_text), ',') AS ids
                FROM adjacency_records GROUP BY user_id))
    WHERE friend_id <> '' GROUP BY user_id, friend_id)"""

TEXT_PAIRS = f"""{TEXT_LINKS},
text_pairs AS (
    SELECT x.user_id AS user_a, y.user_id AS user_b, x.list_size AS size_a, y.list_size AS size_b,
           if(size_a >= size_b, user_a, user_b) AS longer,
           if(size_a >= size_b, user_b, user_a) AS shorter
    FROM text_links x JOIN text_links y ON x.user_id = y.friend_id AND x.friend_id = y.user_id
    WHERE x.user_id < y.user_id)"""

TEXT_ANSWERS = f"""{TEXT_PAIRS},
text_answers AS (
    SELECT user_a, user_b,
           coalesce(string_agg(l.friend_id, ',' ORDER BY l.nth), '') AS mutual_friends,
           count(l.friend_id) AS mutual_count
    FROM text_pairs JOIN text_links s ON s.user_id = shorter
    LEFT JOIN text_links l ON l.user_id = longer AND l.friend_id = s.friend_id
    GROUP BY ALL)"""

REVIEW_RECORDS = f"""review_records AS (
    SELECT f[1] AS review_id, f[2] AS user_id, f[3] AS business_id, {parse_number_sql("f[4]")} AS stars
    FROM (SELECT string_split(line_text, '::') AS f FROM review_lines) WHERE stars IS NOT NULL)"""

BUSINESS_RECORDS = """business_records AS (
    SELECT f[1] AS business_id, f[2] AS full_address, nullif(f[3], '') AS categories
    FROM (SELECT string_split(line_text, '::') AS f FROM business_lines) WHERE len(f) >= 2)"""

SCORE_RECORDS = rf"""score_records AS (
    SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS business_id,
           {parse_number_sql("f[2]")} AS score
    FROM (SELECT string_split(line_text, chr(9)) AS f FROM score_lines) WHERE score IS NOT NULL),
scores AS (SELECT business_id, max(score) AS score FROM score_records GROUP BY ALL)"""

LINKS = """users AS (SELECT DISTINCT user_id FROM friend_lists WHERE user_id IS NOT NULL),
entries AS (
    SELECT user_id, unnest(friends) AS friend_id FROM friend_lists WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT * FROM entries WHERE friend_id IS NOT NULL)"""

FRIENDS = f"""{LINKS},
friends AS (
    SELECT * FROM links WHERE user_id <> friend_id
    INTERSECT SELECT friend_id, user_id FROM links),
degrees AS (
    SELECT user_id, count(friend_id) AS degree
    FROM users LEFT JOIN friends USING (user_id) GROUP BY ALL)"""

LAST_FRIEND_EVENTS = """last_friend_events AS (
    SELECT * FROM friend_events
    WHERE user_id IS NOT NULL AND friend_id IS NOT NULL AND event_at IS NOT NULL
      AND event_kind IN ('add', 'remove')
    QUALIFY row_number() OVER (
        PARTITION BY user_id, friend_id ORDER BY event_at DESC, event_id DESC) = 1)"""

LAST_REVIEW_EVENTS = """last_review_events AS (
    SELECT * REPLACE (if(isfinite(stars), stars, NULL) AS stars) FROM review_events
    WHERE review_id IS NOT NULL AND event_at IS NOT NULL
      AND event_kind IN ('post', 'edit', 'delete')
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY event_at DESC, event_id DESC) = 1)"""

RATINGS = """ratings AS (SELECT * FROM reviews WHERE business_id IS NOT NULL AND isfinite(stars)),
signed_ratings AS (SELECT * FROM ratings WHERE user_id IS NOT NULL),
averages AS (
    SELECT business_id, sum(stars) AS sum_stars, count(*) AS n_reviews,
           sum(stars) / count(*) AS avg_stars
    FROM ratings GROUP BY ALL)"""
