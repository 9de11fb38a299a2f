"""DuckDB SQL implementations of the merchant jobs."""

from patronage.plans.brands_sql import SHARE
from patronage.plans.compose_sql import with_ctes
from patronage.plans.members_sql import ACTIVE_COHORT, FIRST_LISTINGS

# Apply the selected rules in order to `start`, producing one row per distinct description and step.
_RULE_STEPS = r"""
    WITH RECURSIVE rules AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY rule_order) AS turn FROM merchant_rules WHERE {rules}
    ), steps AS (
        SELECT description, count(*) AS n_postings, 0::BIGINT AS step, {start} AS text,
               NULL::BIGINT AS changed_by
        FROM point_postings GROUP BY description
        UNION ALL
        SELECT description, n_postings, turn,
               regexp_replace(text, find_regex, replace(replacement, '\', '\\'), 'g') AS result,
               CASE WHEN result <> text THEN rule_order END
        FROM steps JOIN rules ON turn = step + 1
    )
    SELECT * FROM steps
"""

REWRITTEN_DESCRIPTIONS = f"SELECT description, text, n_postings FROM ({_RULE_STEPS}) QUALIFY step = max(step) OVER ()"

_ALL_RULE_STEPS = _RULE_STEPS.format(rules="true", start="description")

_SCRUBBED = REWRITTEN_DESCRIPTIONS.format(
    rules="rule_kind IN ('punctuation', 'token', 'spaces')",
    start="regexp_replace(description, '[0-9]', '', 'g')",
)

CANONICAL_MERCHANT = f"""
    SELECT description, text AS merchant_name, n_postings
    FROM ({REWRITTEN_DESCRIPTIONS.format(rules="true", start="description")})
"""

DESCRIPTION_SCRUB = f"""
    SELECT text AS scrubbed, count(*) AS n_descriptions, sum(n_postings)::BIGINT AS n_postings
    FROM ({_SCRUBBED}) WHERE description IS NOT NULL GROUP BY ALL
"""

RULE_IMPACT = f"""
    SELECT rule_order, rule_kind, count(description) AS n_descriptions,
           coalesce(sum(n_postings), 0)::BIGINT AS n_postings
    FROM merchant_rules LEFT JOIN ({_ALL_RULE_STEPS}) ON changed_by = rule_order GROUP BY ALL
"""

EARN_TRANSACTIONS = f"""
    SELECT * FROM point_postings
    WHERE member_id IN ({ACTIVE_COHORT}) AND points > 0 AND (source_id = 0 OR point_type_id = 1282)
"""

NAMED_EARNINGS = with_ctes(
    """
    SELECT earning.*, merchant_name
    FROM earning JOIN names ON earning.description IS NOT DISTINCT FROM names.description
    """,
    earning=EARN_TRANSACTIONS,
    names=CANONICAL_MERCHANT,
)

_TOP_MERCHANT_NAMES = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, merchant_name NULLS LAST))::INT
               AS merchant_rank,
           merchant_name, count(*) AS n_postings
    FROM named GROUP BY merchant_name QUALIFY merchant_rank <= 150
"""

TOP_MERCHANTS = with_ctes(_TOP_MERCHANT_NAMES, named=NAMED_EARNINGS)

LABEL = """
    CASE WHEN merchant_name IS NOT NULL OR brand_code IS NOT NULL
         THEN replace(concat_ws(' ', merchant_name, brand_code), 'DINE Points Earned ', '') END
"""

MERCHANT_TRANSACTIONS = with_ctes(
    f"""
    SELECT member_id, points, source_id, point_ts, point_type_id, merchant_name, brand_code,
           {LABEL} AS merchant
    FROM named LEFT JOIN outlets ON location_code = source_id
    WHERE EXISTS (FROM top WHERE top.merchant_name IS NOT DISTINCT FROM named.merchant_name)
    """,
    named=NAMED_EARNINGS,
    top=_TOP_MERCHANT_NAMES,
    outlets=FIRST_LISTINGS,
)

ACTIVITY_BAND = f"""
    SELECT DISTINCT member_id, count(*) OVER (PARTITION BY member_id) AS n_postings,
           merchant, point_ts, source_id, points
    FROM ({MERCHANT_TRANSACTIONS}) QUALIFY n_postings BETWEEN 100 AND 200
"""

ACTIVITY_HISTOGRAM = f"""
    SELECT n_postings, count(*) AS n_members,
           (sum(count(*)) OVER (ORDER BY n_postings))::BIGINT AS members_up_to,
           (sum(sum(n_postings)) OVER (ORDER BY n_postings))::BIGINT AS postings_up_to,
           n_postings BETWEEN 100 AND 200 AS in_band
    FROM (SELECT count(*) AS n_postings FROM ({MERCHANT_TRANSACTIONS}) GROUP BY member_id)
    GROUP BY n_postings
"""

MERCHANT_RATINGS = f"""
    SELECT member_id, merchant, {SHARE.format(part="count(*)", whole="n_postings")} AS rating,
           dense_rank() OVER (ORDER BY member_id) AS user_id,
           dense_rank() OVER (ORDER BY merchant NULLS LAST) AS item_id
    FROM ({ACTIVITY_BAND}) GROUP BY member_id, n_postings, merchant HAVING count(*) >= 3
"""

MERCHANT_OVERLAP = with_ctes(
    """
    SELECT x.merchant AS merchant_x, y.merchant AS merchant_y, x.n AS members_x, y.n AS members_y,
           count(*) AS members_both, count(*) / (x.n + y.n - count(*)) AS jaccard
    FROM patrons x JOIN patrons y ON x.member_id = y.member_id AND x.merchant < y.merchant
    GROUP BY x.merchant, y.merchant, x.n, y.n
    """,
    patrons=f"""
        SELECT member_id, merchant, count(*) OVER (PARTITION BY merchant) AS n
        FROM ({MERCHANT_TRANSACTIONS}) GROUP BY member_id, merchant
    """,
)

UNRULED_MERCHANTS = with_ctes(
    """
    SELECT row_number() OVER (ORDER BY count(*) DESC, stem) AS stem_rank, stem,
           count(DISTINCT merchant_name) AS n_names, count(*) AS n_postings
    FROM named JOIN stems USING (description) ANTI JOIN aliased USING (description)
    WHERE stem <> '' GROUP BY stem HAVING n_names >= 2
    """,
    named=NAMED_EARNINGS,
    stems=f"SELECT description, trim(text, ' ') AS stem FROM ({_SCRUBBED})",
    aliased=f"""
        SELECT description FROM ({_ALL_RULE_STEPS}) JOIN merchant_rules ON changed_by = rule_order
        WHERE rule_kind = 'alias'
    """,
)
