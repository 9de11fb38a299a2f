"""DuckDB reference queries for the exploration jobs."""

from patronage.plans import (
    brands_sql,
    files_sql,
    merchants_sql,
    neighbors_sql,
    studies_sql,
)
from patronage.plans.compose_sql import with_ctes
from patronage.plans.matrices_sql import CELLS, CENTER_RATINGS, SPLIT_GIVEN, SPLIT_USERS
from patronage.plans.members_sql import ACTIVE_COHORT, FIRST_LISTINGS, REACHABLE_MEMBERS

POINTS_LEDGER = "SELECT member_id, point_ts, points FROM point_postings"

DELIVERY_DELAYS = (
    "SELECT *, (load_date - point_ts::DATE)::INT AS delay_days FROM point_postings"
)

POSTINGS_BY_LOCATION_CODE = (
    "SELECT * RENAME (source_id AS location_code) FROM point_postings"
)

PARTNER_EARNINGS = (
    "SELECT * FROM point_postings WHERE point_type_id = 1282 AND points > 0"
)

ALL_EARNINGS = """
    SELECT * FROM point_postings WHERE (source_id = 0 OR point_type_id = 1282) AND points > 0
"""

COMPLETE_POSTINGS = "SELECT * FROM point_postings WHERE COLUMNS(*) IS NOT NULL"

DISTINCT_POSTINGS = (
    "SELECT DISTINCT member_id, points, source_id, point_ts FROM point_postings"
)

FIRST_POSTINGS = """
    SELECT * FROM point_postings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY member_id
        ORDER BY load_date, point_ts NULLS FIRST, points NULLS FIRST, source_id NULLS FIRST,
                 point_type_id NULLS FIRST, description NULLS FIRST)
"""

POSTING_CHANNELS = (
    "SELECT *, if(source_id = 0, 'card', 'other') AS channel FROM point_postings"
)

COHORT_POSTINGS = f"SELECT * FROM point_postings WHERE member_id IN ({ACTIVE_COHORT})"

OUTLET_POSTINGS = f"""
    SELECT p.*, brand_code
    FROM point_postings p JOIN ({FIRST_LISTINGS}) ON location_code = source_id
"""

BRANDED_POSTINGS = f"""
    SELECT p.*, brand_code
    FROM point_postings p LEFT JOIN ({FIRST_LISTINGS}) ON location_code = source_id
"""

POSTINGS_WITH_ACTIVITY = """
    SELECT *, count(*) OVER (PARTITION BY member_id) AS n_postings
    FROM point_postings WHERE member_id IS NOT NULL
"""

HOME_AND_OUTLET_CITIES = """
    SELECT d.city AS city_x, l.city AS city_y, count(*) AS n_postings
    FROM point_postings JOIN customer_detail d USING (member_id)
    JOIN partner_locations l ON location_code = source_id
    GROUP BY ALL
"""

POSTINGS_PER_MEMBER = (
    "SELECT member_id, count(*) AS n_postings FROM point_postings GROUP BY ALL"
)

REGULAR_MEMBERS = f"{POSTINGS_PER_MEMBER} HAVING n_postings BETWEEN 100 AND 200"

MEMBERS_BY_ACTIVITY = f"""
    SELECT *, row_number() OVER (ORDER BY n_postings DESC, member_id NULLS LAST) AS activity_rank
    FROM ({POSTINGS_PER_MEMBER})
"""

EMAIL_READERS = "SELECT * FROM member_attributes WHERE opens_email"

MEMBER_ACCOUNTS = """
    SELECT * FROM account_balance
    JOIN enrollment USING (member_id) JOIN member_attributes USING (member_id)
"""

ENROLLMENT_DETAILS = (
    "SELECT * FROM enrollment LEFT JOIN customer_detail USING (member_id)"
)

DELIVERED_MEMBER_KEYS = f"""
    SELECT member_id, account_close_key FROM ({files_sql.DELIVERED_ENROLLMENT})
"""

LATEST_PERIOD = "SELECT max(activity_period) AS activity_period FROM quality_activity"

VISITS_PER_BRAND = (
    f"SELECT member_id, brand_code, n_visits FROM ({brands_sql.VISIT_SHARES})"
)

LABELLED_BRAND_RATINGS = f"""
    SELECT 'u' || user_id AS user_label, 'm' || item_id AS item_label, rating
    FROM ({brands_sql.BRAND_RATINGS})
"""

AUDIENCE_RATINGS = f"""
    SELECT * FROM ({brands_sql.BRAND_RATINGS}) WHERE member_id IN ({REACHABLE_MEMBERS})
"""

TOP_RAW_DESCRIPTIONS = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, description NULLS LAST))::INT
               AS description_rank,
           description, count(*) AS n_postings
    FROM point_postings GROUP BY description QUALIFY description_rank <= 150
"""

AFTER_ALIAS_RULES, AFTER_PUNCTUATION_RULES, AFTER_TOKEN_RULES, AFTER_SPACE_RULES = (
    merchants_sql.REWRITTEN_DESCRIPTIONS.format(
        rules=f"rule_kind = '{kind}'", start="description"
    )
    for kind in ("alias", "punctuation", "token", "spaces")
)

MERCHANT_LABELS = f"""
    SELECT merchant_name, brand_code, merchant, count(*) AS n_postings
    FROM ({merchants_sql.MERCHANT_TRANSACTIONS}) GROUP BY ALL
"""

MATRIX_SIZE = f"""
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(*) AS n_ratings
    FROM ({CELLS})
"""

MEAN_RATING = f"SELECT avg(rating) AS mean_rating FROM ({CELLS})"

CATALOGUE_ERRORS = with_ctes(
    f"""
    SELECT user_id, item_id, rating, prediction, prediction - rating AS error,
           (prediction - rating) ^ 2 AS squared_error
    FROM ({studies_sql.POPULAR_SCORED})
    """,
    split=SPLIT_GIVEN,
    **neighbors_sql.SPLIT_CTES,
)

CATALOGUE_ACCURACY = f"SELECT {studies_sql.ERROR_METRICS} FROM ({CATALOGUE_ERRORS})"

CHANCE_COSINE, CHANCE_JACCARD, CHANCE_PEARSON = (
    with_ctes(
        f"""
        SELECT user_id, neighbor_id, coalesce(n_common, 0) AS n_common, {measure} AS similarity
        FROM pairs LEFT JOIN ({neighbors_sql.SIMILARITIES}) USING (user_id, neighbor_id)
        """,
        candidates=CENTER_RATINGS,
        targets="FROM candidates",
        pairs=f"""
            SELECT user_id, lead(user_id) OVER (ORDER BY draw_rank) AS neighbor_id
            FROM ({SPLIT_USERS}) QUALIFY neighbor_id IS NOT NULL
        """,
    )
    for measure in ("cosine", "coalesce(jaccard, 0)", "pearson")
)
