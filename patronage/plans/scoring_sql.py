"""DuckDB reference queries for the scoring jobs that have exact results."""

from patronage.plans.brands_sql import BRAND_RATINGS, PARTNER_VISITS, VISIT_SHARES
from patronage.plans.compose_sql import with_ctes
from patronage.plans.files_sql import CARD_HOLDERS_FROM_TEXT, CSV_SCAN
from patronage.plans.matrices_sql import CENTRED
from patronage.plans.neighbors_sql import NEIGHBOR_PREDICTIONS

POPULAR_MEMBER_SCORING = with_ctes(
    """
    SELECT member_id, brand_code, member_id IN (SELECT member_id FROM cells) AS is_rated,
           own_mean + brand_offset AS prediction
    FROM chosen JOIN (SELECT brand_code, avg(centred) AS brand_offset FROM cells GROUP BY ALL)
        ON NOT list_contains(visited, brand_code)
    """,
    cells=CENTRED.format(cells=BRAND_RATINGS),
    chosen=f"""
        SELECT member_id, avg(rating) AS own_mean, list(brand_code) AS visited
        FROM ({VISIT_SHARES}) WHERE member_id IN (SELECT member_id FROM ({CARD_HOLDERS_FROM_TEXT}))
        GROUP BY ALL
    """,
)

_AS_CELLS = "SELECT member_id AS user_id, brand_code AS item_id, rating FROM"

UBCF_DELIVERY_SCORING = with_ctes(
    """
    SELECT measure, user_id AS member_id, item_id AS brand_code,
           user_id IN (SELECT user_id FROM candidates) AS is_rated, n_neighbors, prediction
    FROM votes
    """,
    delivered=f"SELECT *, NULL::DATE AS load_date FROM ({CSV_SCAN})",
    all_postings="FROM point_postings UNION ALL BY NAME FROM delivered",
    new_visits=with_ctes(PARTNER_VISITS, point_postings="FROM delivered"),
    shares=with_ctes(VISIT_SHARES, point_postings="FROM all_postings"),
    targets=CENTRED.format(
        cells=f"{_AS_CELLS} shares SEMI JOIN new_visits USING (member_id)"
    ),
    candidates=CENTRED.format(cells=f"{_AS_CELLS} ({BRAND_RATINGS})"),
    votes=NEIGHBOR_PREDICTIONS.format(lengths=[50]),
)
