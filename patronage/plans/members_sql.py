"""DuckDB SQL implementations of the member jobs."""

from patronage.plans.compose_sql import with_ctes

LATEST_SNAPSHOT = """
    SELECT * FROM quality_activity
    WHERE activity_period = (SELECT max(activity_period) FROM quality_activity)
"""

MEMBER_PROFILE = with_ctes(
    """
    SELECT * EXCLUDE (activity_period)
    FROM account_balance
    JOIN enrollment USING (member_id)
    JOIN member_attributes USING (member_id)
    JOIN latest USING (member_id)
    """,
    latest=LATEST_SNAPSHOT,
)

REACHABLE_MEMBERS = f"""
    SELECT member_id FROM ({MEMBER_PROFILE}) WHERE opens_email AND is_marketable AND is_reachable
"""

_HAS_MEMBER_RECORDS = """
    member_id IN (SELECT member_id FROM account_balance)
    AND member_id IN (SELECT member_id FROM enrollment)
    AND member_id IN (SELECT member_id FROM member_attributes)
"""

DATED_COHORT = f"""
    SELECT DISTINCT member_id, activity_period FROM ({LATEST_SNAPSHOT})
    WHERE has_activity AND {_HAS_MEMBER_RECORDS}
"""

ACTIVE_COHORT = f"SELECT member_id FROM ({DATED_COHORT})"

COHORT_HISTORY = with_ctes(
    """
    SELECT activity_period, n_active, n_active - n_stayed AS n_entered,
           n_before - n_stayed AS n_left
    FROM (
        SELECT activity_period,
               (SELECT count(*) FROM cohorts WHERE month = activity_period) AS n_active,
               (SELECT count(*) FROM cohorts WHERE month = previous) AS n_before,
               (SELECT count(*) FROM cohorts a JOIN cohorts b USING (member_id)
                WHERE a.month = activity_period AND b.month = previous) AS n_stayed
        FROM periods
    )
    """,
    periods="""
        SELECT activity_period, lag(activity_period) OVER (ORDER BY activity_period) AS previous
        FROM quality_activity WHERE activity_period IS NOT NULL GROUP BY activity_period
    """,
    cohorts=f"""
        SELECT DISTINCT activity_period AS month, member_id FROM quality_activity
        WHERE has_activity AND {_HAS_MEMBER_RECORDS}
    """,
)

MEMBER_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS extract_name,
           (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM {table} WHERE member_id IS NULL) AS n_null_keys,
           (SELECT count(DISTINCT member_id) FROM {table}) AS n_members,
           (SELECT count(member_id) FROM (
               SELECT member_id FROM {table} GROUP BY ALL HAVING count(*) > 1)) AS n_repeated,
           (SELECT count(member_id) FROM (
               SELECT member_id FROM (SELECT DISTINCT * FROM {table})
               GROUP BY ALL HAVING count(*) > 1)) AS n_conflicting,
           count(DISTINCT member_id) AS n_missing,
           count(member_id) AS n_orphan_postings
    FROM point_postings ANTI JOIN {table} USING (member_id)
    """
    for table in (
        "account_balance",
        "enrollment",
        "member_attributes",
        "customer_detail",
    )
)

_WIDE_TABLE_TEMPLATE = """
    SELECT a.*, e.* EXCLUDE (member_id), member_name, segment, d.city AS city_x, service_note,
           p.* EXCLUDE (member_id), row_order, brand_code, location_name, l.city AS city_y
    FROM member_attributes a
    JOIN enrollment e ON e.member_id = a.member_id
    LEFT JOIN customer_detail d ON d.member_id = a.member_id
    LEFT JOIN point_postings p ON p.member_id = a.member_id
    LEFT JOIN {locations} l ON location_code = source_id
    WHERE opens_email AND (is_bns OR is_vcl)
"""

FIRST_LISTINGS = """
    SELECT * FROM partner_locations
    QUALIFY row_order = min(row_order) OVER (PARTITION BY location_code)
"""

UNIVERSAL_DATASET = _WIDE_TABLE_TEMPLATE.format(locations="partner_locations")

DEDUPED_UNIVERSAL_DATASET = _WIDE_TABLE_TEMPLATE.format(locations=f"({FIRST_LISTINGS})")

_TOTALS = "SELECT member_id, count(*) AS n, sum(points)::BIGINT AS points FROM ({}) GROUP BY ALL"

UNIVERSAL_FANOUT_AUDIT = with_ctes(
    """
    SELECT member_id, wide.n AS wide_rows, coalesce(wide.points, 0) AS wide_points,
           deduped.n AS deduped_rows, coalesce(deduped.points, 0) AS deduped_points,
           coalesce(posted.n, 0) AS n_postings, coalesce(posted.points, 0) AS posted_points
    FROM wide JOIN deduped USING (member_id) LEFT JOIN posted USING (member_id)
    """,
    wide=_TOTALS.format(UNIVERSAL_DATASET),
    deduped=_TOTALS.format(DEDUPED_UNIVERSAL_DATASET),
    posted=_TOTALS.format("FROM point_postings"),
)
