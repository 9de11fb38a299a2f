"""DuckDB SQL implementations of the posting jobs."""

from patronage.plans import brands_sql, members_sql, merchants_sql

DENSE_IDS = """
    SELECT member_id, row_number() OVER (ORDER BY member_id NULLS LAST) AS user_id,
           'u' || user_id AS user_label
    FROM point_postings GROUP BY member_id
"""

SORTED_POSTINGS = """
    SELECT row_number() OVER (
               ORDER BY member_id, point_ts DESC NULLS LAST, points, source_id, point_type_id,
                        description, load_date) AS row_no, *
    FROM point_postings
"""

POSTING_QUALITY_REPORT = """
    SELECT load_date, count(*) AS n_rows,
           count(*) FILTER (copy_no > 1) AS n_repeats,
           count(*) FILTER (load_date - point_ts::DATE > 2) AS n_late,
           count(*) FILTER (member_id IS NULL OR points IS NULL OR source_id IS NULL
                            OR point_type_id IS NULL OR point_ts IS NULL) AS n_incomplete,
           count(source_id) FILTER (point_type_id = 1282 AND NOT is_listed) AS n_unknown_location
    FROM (
        SELECT *, EXISTS (FROM partner_locations WHERE location_code = source_id) AS is_listed,
               row_number() OVER (
                   PARTITION BY member_id, points, source_id, point_type_id, point_ts, description
                   ORDER BY load_date) AS copy_no
        FROM point_postings
    )
    GROUP BY load_date
"""

_FUNNEL_STAGES = {
    "point_postings": "FROM point_postings",
    "member_profile": members_sql.MEMBER_PROFILE,
    "active_cohort": members_sql.ACTIVE_COHORT,
    "earn_transactions": merchants_sql.EARN_TRANSACTIONS,
    "merchant_transactions": merchants_sql.MERCHANT_TRANSACTIONS,
    "activity_band": merchants_sql.ACTIVITY_BAND,
    "merchant_ratings": merchants_sql.MERCHANT_RATINGS,
    "partner_visits": brands_sql.PARTNER_VISITS,
    "eligible_members": brands_sql.ELIGIBLE_MEMBERS,
    "brand_ratings": brands_sql.BRAND_RATINGS,
}

COHORT_FUNNEL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) n_rows, count(DISTINCT member_id) n_members FROM ({sql})"
    for stage, sql in _FUNNEL_STAGES.items()
)
