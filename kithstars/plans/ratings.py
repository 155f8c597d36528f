"""Reports on the stored reviews and businesses."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.plans import common_sql as sql
from kithstars.ratings import areas, associations, audiences, businesses, scores, users
from kithstars.sources.scratch import materialize, tidy
from kithstars.sources.tables import load, load_all
from kithstars.sources.text import parse_score_records


@tidy
def one_row_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate businesses and count the source rows and distinct versions of each."""
    return businesses.count_detail_versions(load(spark, data_dir, "businesses"))


ONE_ROW_PER_BUSINESS_SQL = f"""
SELECT * FROM {sql.deduplicate_businesses_sql("businesses")}
JOIN (SELECT business_id, count(*) AS n_rows FROM businesses GROUP BY ALL) USING (business_id)
JOIN (SELECT business_id, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM businesses) GROUP BY ALL) USING (business_id)"""


@tidy
def business_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses that are missing details, reviews or an address."""
    return businesses.find_coverage_gaps(
        *load_all(spark, data_dir, "reviews", "businesses")
    )


BUSINESS_ID_COVERAGE_SQL = """
SELECT business_id,
       CASE WHEN b.n IS NULL THEN 'no_details' WHEN r.n IS NULL THEN 'no_reviews'
            WHEN coalesce(address, '') = '' THEN 'no_address' END AS issue,
       coalesce(r.n, 0) AS n_review_rows, coalesce(b.n, 0) AS n_business_rows
FROM (SELECT business_id, count(*) AS n FROM reviews GROUP BY ALL) r
FULL JOIN (SELECT business_id, count(*) AS n, max(full_address) AS address
           FROM businesses GROUP BY ALL) b USING (business_id)
WHERE business_id IS NOT NULL AND issue IS NOT NULL"""


@tidy
def top_rated_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by Bayesian average rating, with their details."""
    top_businesses = materialize(
        scores.top_by_bayesian_average(load(spark, data_dir, "reviews"))
    )
    return businesses.with_details(
        top_businesses, load(spark, data_dir, "businesses")
    ).select(
        "business_id",
        "place",
        *businesses.DETAIL_COLUMNS,
        "n_reviews",
        "avg_stars",
        "weighted_stars",
    )


TOP_RATED_WEIGHTED_SQL = f"""WITH {sql.RATINGS},
weighted AS (
    SELECT *, (sum_stars + 10 * (SELECT avg(stars) FROM ratings)) / (n_reviews + 10)
              AS weighted_stars
    FROM averages)
SELECT business_id, row_number() OVER (ORDER BY weighted_stars DESC, business_id)::INT AS place,
       full_address, categories, n_reviews, avg_stars, weighted_stars
FROM weighted LEFT JOIN {sql.deduplicate_businesses_sql("businesses")} USING (business_id)
QUALIFY place <= 10"""


@tidy
def top_rated_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated businesses in each category."""
    return businesses.best_per_category(
        *load_all(spark, data_dir, "reviews", "businesses")
    )


TOP_RATED_PER_CATEGORY_SQL = f"""WITH {sql.RATINGS}
SELECT category, business_id,
       row_number() OVER (PARTITION BY category ORDER BY avg_stars DESC, business_id)::INT AS place,
       n_reviews, avg_stars
FROM (SELECT DISTINCT business_id, unnest({sql.parse_categories_sql("categories")}) AS category
      FROM {sql.deduplicate_businesses_sql("businesses")})
JOIN averages USING (business_id) QUALIFY place <= 10"""


@tidy
def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating histogram, median and standard deviation."""
    return scores.star_distribution(load(spark, data_dir, "reviews"))


STAR_DISTRIBUTION_SQL = f"""WITH {sql.RATINGS}
SELECT business_id,
       count(*) FILTER (stars = 1) AS n_1, count(*) FILTER (stars = 2) AS n_2,
       count(*) FILTER (stars = 3) AS n_3, count(*) FILTER (stars = 4) AS n_4,
       count(*) FILTER (stars = 5) AS n_5,
       count(*) FILTER (stars NOT IN (1, 2, 3, 4, 5)) AS n_other,
       median(stars) AS median_stars, stddev_pop(stars) AS stddev_stars
FROM ratings GROUP BY ALL"""


@tidy
def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's current rank with its rank in an earlier score file."""
    old_scores = parse_score_records(load(spark, data_dir, "score_lines"), "drop")
    return scores.ranking_changes(old_scores, load(spark, data_dir, "reviews"))


SCORE_CHANGES_SQL = f"""WITH {sql.SCORE_RECORDS}, {sql.RATINGS}
SELECT business_id, score AS old_score, avg_stars AS new_score, old_place, new_place,
       old_place - new_place AS places_gained
FROM (SELECT *, rank() OVER (ORDER BY score DESC) AS old_place FROM scores)
FULL JOIN (SELECT *, rank() OVER (ORDER BY avg_stars DESC) AS new_place FROM averages)
USING (business_id)"""


@tidy
def area_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's business, review and distinct reviewer counts and its average rating."""
    return areas.summarize_areas(
        *load_all(spark, data_dir, "areas", "businesses", "reviews")
    )


AREA_MEMBERS = """area_members AS (
    SELECT area_id, business_id, max(full_address) AS full_address
    FROM areas JOIN businesses ON contains(full_address, area_text) GROUP BY ALL)"""

AREA_RATING_SUMMARY_SQL = f"""WITH {sql.RATINGS}, {AREA_MEMBERS}
SELECT area_id, area_text, count(DISTINCT business_id) AS n_businesses, count(stars) AS n_reviews,
       count(DISTINCT user_id) AS n_reviewers, avg(stars) AS avg_stars
FROM areas LEFT JOIN area_members USING (area_id) LEFT JOIN ratings USING (business_id)
GROUP BY ALL"""


@tidy
def top_rated_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated businesses in each area."""
    return areas.best_per_area(
        *load_all(spark, data_dir, "areas", "businesses", "reviews")
    )


TOP_RATED_PER_AREA_SQL = f"""WITH {sql.RATINGS}, {AREA_MEMBERS}
SELECT area_id, business_id,
       row_number() OVER (PARTITION BY area_id ORDER BY avg_stars DESC, business_id)::INT AS place,
       full_address, n_reviews, avg_stars
FROM area_members JOIN averages USING (business_id) QUALIFY place <= 10"""


@tidy
def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of average business ratings in each area."""
    return areas.estimate_percentiles(
        *load_all(spark, data_dir, "areas", "businesses", "reviews")
    )


@tidy
def ratings_by_state_and_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ratings by postal code and state, with a grand total."""
    return areas.summarize_postal_codes(
        *load_all(spark, data_dir, "reviews", "businesses")
    )


RATINGS_BY_STATE_AND_ZIP_SQL = f"""WITH {sql.RATINGS},
located AS (
    SELECT business_id, stars, regexp_matches(address, ', [A-Z]{{2}} [0-9]{{5}}$') AS known,
           if(known, address[-8:-7], 'unknown') AS state, if(known, address[-5:], 'unknown') AS zip
    FROM ratings
    LEFT JOIN (SELECT business_id, max(full_address) AS address FROM businesses GROUP BY ALL)
    USING (business_id))
SELECT grain, if(grain = 'total', 'all', state) AS state_code,
       if(grain = 'zip', zip, 'all') AS zip_code,
       count(DISTINCT business_id) AS n_businesses, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT *, unnest(['zip', 'state', 'total']) AS grain FROM located) GROUP BY ALL"""


@tidy
def area_reviewer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings inside and outside Palo Alto for each user who rated a business there."""
    return areas.compare_inside_and_outside(
        *load_all(spark, data_dir, "reviews", "businesses")
    )


AREA_REVIEWER_COMPARISON_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, count(*) FILTER (inside) AS n_inside, avg(stars) FILTER (inside) AS avg_inside,
       count(*) FILTER (NOT inside) AS n_outside, avg(stars) FILTER (NOT inside) AS avg_outside
FROM (SELECT *, EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id
                        AND contains(full_address, 'Palo Alto')) AS inside
      FROM signed_ratings r)
GROUP BY user_id HAVING n_inside > 0"""


@tidy
def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and compare their ratings with peers' on the same businesses."""
    return users.user_profiles(load(spark, data_dir, "reviews"))


REVIEWER_PROFILES_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS avg_stars, count(peer) AS n_compared,
       avg(stars) FILTER (peer IS NOT NULL) AS own_avg_stars, avg(peer) AS peer_avg_stars
FROM (SELECT *, (sum(stars) OVER everyone - sum(stars) OVER own)
                / nullif(count(*) OVER everyone - count(*) OVER own, 0) AS peer
      FROM signed_ratings
      WINDOW everyone AS (PARTITION BY business_id), own AS (PARTITION BY business_id, user_id))
GROUP BY ALL"""


@tidy
def repeat_review_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses with repeat reviewers and their average rating, weighting users equally."""
    return users.measure_repeat_rating_effect(load(spark, data_dir, "reviews"))


REPEAT_REVIEW_EFFECT_SQL = f"""WITH {sql.RATINGS}
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
       count(DISTINCT user_id) FILTER (n > 1) AS n_repeaters, avg(stars) AS avg_stars,
       sum(stars / n) / count(DISTINCT user_id) AS one_vote_stars
FROM (SELECT *, count(*) OVER (PARTITION BY business_id, user_id) AS n FROM signed_ratings)
GROUP BY business_id HAVING max(n) > 1"""


@tidy
def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per business."""
    return users.estimate_audiences(load(spark, data_dir, "reviews"))


@tidy
def top_co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten business pairs with the most reviewers in common."""
    return audiences.top_co_reviewed(
        *load_all(spark, data_dir, "reviews", "businesses")
    )


AUDIENCE_OVERLAPS = """audiences AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT user_id, business_id FROM reviews
          WHERE user_id IS NOT NULL AND business_id IS NOT NULL)),
audience_overlaps AS (
    SELECT x.business_id AS one, y.business_id AS other, count(*) AS n_shared,
           count(*) / (x.size + y.size - count(*)) AS jaccard
    FROM audiences x JOIN audiences y USING (user_id) WHERE x.business_id <> y.business_id
    GROUP BY x.business_id, y.business_id, x.size, y.size)"""

TOP_CO_REVIEWED_BUSINESSES_SQL = f"""WITH {AUDIENCE_OVERLAPS}
SELECT *, (SELECT max(full_address) FROM businesses WHERE business_id = business_a) AS address_a,
       (SELECT max(full_address) FROM businesses WHERE business_id = business_b) AS address_b
FROM (SELECT one AS business_a, other AS business_b,
             row_number() OVER (ORDER BY n_shared DESC, one, other)::INT AS place, n_shared
      FROM audience_overlaps WHERE one < other QUALIFY place <= 10)"""


@tidy
def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten nearest neighbours by Jaccard similarity of reviewer sets."""
    return audiences.most_similar(load(spark, data_dir, "reviews"))


SIMILAR_BUSINESSES_SQL = f"""WITH {AUDIENCE_OVERLAPS}
SELECT one AS business_id, other AS similar_id,
       row_number() OVER (PARTITION BY one ORDER BY jaccard DESC, other)::INT AS place,
       n_shared, jaccard
FROM audience_overlaps QUALIFY place <= 10"""


@tidy
def business_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between co-reviewed businesses, supported by at least ten reviewers."""
    return associations.association_rules(load(spark, data_dir, "reviews"))
