"""DuckDB reference queries for the final output of streaming jobs with no batch equivalent."""

from patronage.plans.brands_sql import PARTNER_VISITS
from patronage.plans.files_sql import VALIDATED_POSTINGS

LOAD_REPORT = f"""
    SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
           max(point_ts) FILTER (reason IS NULL) AS latest_ts
    FROM ({VALIDATED_POSTINGS}) GROUP BY file_name
"""

DAILY_BRAND_VISITS = f"""
    SELECT point_ts::DATE AS visit_date, brand_code, count(*) AS n_visits,
           count(DISTINCT member_id) AS n_members, sum(points)::BIGINT AS total_points
    FROM ({PARTNER_VISITS}) GROUP BY ALL
"""
