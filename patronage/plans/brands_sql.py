"""DuckDB reference queries for the brand jobs."""

from patronage.plans.compose_sql import with_ctes
from patronage.plans.members_sql import ACTIVE_COHORT, FIRST_LISTINGS

# `10 * part / whole` to two decimals. Scaling before rounding keeps .5 ties exact in a double.
SHARE = "round_even(1000 * {part} / {whole}, 0) / 100"

LOCATION_KEEP_FIRST = """
    SELECT *, count(*) OVER code AS n_rows, count(DISTINCT brand_code) OVER code AS n_brands
    FROM partner_locations
    WINDOW code AS (PARTITION BY location_code)
    QUALIFY row_order = min(row_order) OVER code
"""

DELIVERED_VISITS = with_ctes(
    """
    SELECT member_id, points, source_id, brand_code, point_ts,
           min(year(load_date) * 100 + month(load_date))::INT AS batch
    FROM point_postings JOIN cohort USING (member_id) JOIN outlets ON location_code = source_id
    WHERE point_type_id = 1282 AND points > 0 AND brand_code IS NOT NULL AND point_ts IS NOT NULL
    GROUP BY ALL
    """,
    cohort=ACTIVE_COHORT,
    outlets=FIRST_LISTINGS,
)

PARTNER_VISITS = f"SELECT * EXCLUDE (batch) FROM ({DELIVERED_VISITS})"

VISIT_TOTALS = f"""
    SELECT member_id, count(*) AS n_visits, count(DISTINCT brand_code) AS n_brands
    FROM ({PARTNER_VISITS}) GROUP BY ALL
"""

ELIGIBLE_MEMBERS = f"SELECT * FROM ({VISIT_TOTALS}) WHERE n_visits > 2 AND n_brands > 2"

ELIGIBILITY_GRID = with_ctes(
    """
    SELECT min_visits::INT AS min_visits, min_brands::INT AS min_brands,
           count(member_id) AS n_members,
           coalesce(sum(n_brands), 0)::BIGINT AS n_ratings,
           coalesce(sum(n_visits), 0)::BIGINT AS n_visits
    FROM (SELECT range AS min_visits, unnest(range(1, 10)) AS min_brands FROM range(1, 11))
    LEFT JOIN totals ON n_visits >= min_visits AND n_brands >= min_brands
    GROUP BY ALL
    """,
    totals=VISIT_TOTALS,
)

VISIT_SHARES = f"""
    SELECT member_id, brand_code, count(*) AS n_visits,
           (sum(count(*)) OVER (PARTITION BY member_id))::BIGINT AS total_visits,
           {SHARE.format(part="n_visits", whole="total_visits")} AS rating
    FROM ({PARTNER_VISITS}) GROUP BY member_id, brand_code
"""

RATED_VISITS = f"""
    SELECT * FROM ({VISIT_SHARES})
    QUALIFY total_visits > 2 AND count(*) OVER (PARTITION BY member_id) > 2
"""

BRAND_RATINGS = f"""
    SELECT member_id, brand_code, rating,
           dense_rank() OVER (ORDER BY member_id) AS user_id,
           dense_rank() OVER (ORDER BY brand_code) AS item_id
    FROM ({RATED_VISITS})
"""

RATING_DISTRIBUTION = f"""
    SELECT brand_code, floor(rating)::INT AS rating_from, count(*) AS n_ratings,
           count(*) / sum(count(*)) OVER (PARTITION BY brand_code) AS share
    FROM ({RATED_VISITS}) GROUP BY brand_code, rating_from
"""

# A member becomes eligible at their third brand, which also implies at least three visits.
BRAND_RATINGS_REFRESH = with_ctes(
    """
    SELECT member_id, brand_code, rating,
           dense_rank() OVER (ORDER BY member_batch, member_id) AS user_id,
           dense_rank() OVER (ORDER BY brand_batch, brand_code) AS item_id,
           first_batch
    FROM (SELECT *, min(first_batch) OVER (PARTITION BY brand_code) AS brand_batch FROM dated)
    """,
    first_visits=f"""
        SELECT member_id, brand_code, min(batch) AS batch FROM ({DELIVERED_VISITS}) GROUP BY ALL
    """,
    eligibility="""
        SELECT member_id, list(batch ORDER BY batch)[3] AS member_batch
        FROM first_visits GROUP BY ALL
    """,
    dated=f"""
        SELECT *, greatest(batch, member_batch) AS first_batch
        FROM ({RATED_VISITS}) JOIN first_visits USING (member_id, brand_code)
        JOIN eligibility USING (member_id)
    """,
)
