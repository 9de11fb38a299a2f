"""DuckDB SQL implementations of the popularity jobs."""

from patronage.plans.brands_sql import BRAND_RATINGS
from patronage.plans.compose_sql import with_ctes
from patronage.plans.matrices_sql import CENTER_RATINGS, CENTRED
from patronage.plans.members_sql import REACHABLE_MEMBERS

FIRST_NINE_ITEMS = ", ".join(
    f"max(prediction) FILTER (item_id = {item}) AS m{item}" for item in range(1, 10)
)

_OFFSETS = "SELECT item_id, count(*) n_ratings, avg(centred) item_offset FROM cells GROUP BY ALL"

POPULAR_FIT = with_ctes(_OFFSETS, cells=CENTER_RATINGS)

_UNRATED = f"""
    SELECT user_id, item_id, item_offset, user_mean + item_offset AS prediction
    FROM (SELECT user_id, avg(rating) AS user_mean, list(item_id) AS rated FROM cells GROUP BY ALL)
    JOIN ({_OFFSETS}) ON NOT list_contains(rated, item_id)
"""

POPULAR_TOP_N = with_ctes(
    """
    SELECT user_id, (row_number() OVER (
               PARTITION BY user_id ORDER BY round(item_offset, 9) DESC, item_id
           ))::INT AS item_rank,
           item_id, prediction
    FROM unrated QUALIFY item_rank <= 10
    """,
    cells=CENTER_RATINGS,
    unrated=_UNRATED,
)

_BRAND_TABLES = {"cells": CENTRED.format(cells=BRAND_RATINGS), "unrated": _UNRATED}

POPULAR_PREDICT = with_ctes(
    """
    SELECT member_id, brand_code, user_id, item_id, prediction FROM unrated
    JOIN (SELECT DISTINCT user_id, member_id FROM cells) USING (user_id)
    JOIN (SELECT DISTINCT item_id, brand_code FROM cells) USING (item_id)
    """,
    **_BRAND_TABLES,
)

PREDICTION_MATRIX = with_ctes(
    f"""
    SELECT user_id, 'u' || user_id AS user_label, {FIRST_NINE_ITEMS}
    FROM (SELECT DISTINCT user_id FROM cells) LEFT JOIN unrated USING (user_id) GROUP BY user_id
    """,
    **_BRAND_TABLES,
)

NEXT_BRAND_OFFERS = f"""
    SELECT member_id, brand_code, prediction FROM ({POPULAR_PREDICT})
    WHERE member_id IN ({REACHABLE_MEMBERS})
    WINDOW liking AS (PARTITION BY member_id ORDER BY round(prediction, 9) DESC, item_id)
    QUALIFY row_number() OVER liking = 1
"""
