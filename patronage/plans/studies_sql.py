"""DuckDB reference queries for the model evaluations that have exact results."""

from patronage.plans.brands_sql import BRAND_RATINGS, DELIVERED_VISITS, SHARE
from patronage.plans.compose_sql import with_ctes
from patronage.plans.matrices_sql import (
    ALL_BUT_ONE,
    CENTRED,
    SHUFFLED_CELLS,
    SPLIT_GIVEN,
)
from patronage.plans.merchants_sql import MERCHANT_RATINGS
from patronage.plans.neighbors_sql import BRAND_SPLIT, SPLIT_CTES, NEIGHBOR_PREDICTIONS

ERROR_METRICS = """
    count(rating) AS n_truth, count(prediction) AS n_scored,
    sqrt(avg((prediction - rating) ^ 2)) AS rmse, avg((prediction - rating) ^ 2) AS mse,
    avg(abs(prediction - rating)) AS mae
"""

POPULAR_SCORED = """
    SELECT 'popular' AS model, split.*, own_mean + item_offset AS prediction FROM split
    LEFT JOIN (SELECT user_id, avg(rating) AS own_mean FROM targets GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(centred) AS item_offset FROM candidates GROUP BY ALL)
        USING (item_id)
    WHERE split_role = 'unknown'
"""

_USER_BASED_SCORED = f"""
    SELECT 'ubcf_' || measure AS model, *
    FROM (
        SELECT *, unnest({{lengths}}) AS max_neighbors
        FROM (SELECT *, unnest(['cosine', 'jaccard', 'pearson']) AS measure FROM split)
        WHERE split_role = 'unknown'
    )
    LEFT JOIN ({NEIGHBOR_PREDICTIONS}) USING (measure, max_neighbors, user_id, item_id)
"""

_SCORED = (
    f"{POPULAR_SCORED} UNION ALL BY NAME {_USER_BASED_SCORED.format(lengths=[50])}"
)

_ERRORS_BY_MODEL = f"""
    SELECT model, {ERROR_METRICS}
    FROM (SELECT unnest(['popular', 'ubcf_cosine', 'ubcf_jaccard', 'ubcf_pearson']) AS model)
    LEFT JOIN ({_SCORED}) USING (model) GROUP BY model
"""

BRAND_MODEL_ERRORS = with_ctes(_ERRORS_BY_MODEL, split=BRAND_SPLIT, **SPLIT_CTES)

MERCHANT_MODEL_ERRORS = with_ctes(
    _ERRORS_BY_MODEL, split=ALL_BUT_ONE.format(cells=MERCHANT_RATINGS), **SPLIT_CTES
)

POPULAR_EVALUATION = f"SELECT * FROM ({BRAND_MODEL_ERRORS}) WHERE model = 'popular'"

UBCF_EVALUATION = f"SELECT * FROM ({BRAND_MODEL_ERRORS}) WHERE model <> 'popular'"

ACCURACY_BY_BRAND = with_ctes(
    f"""
    SELECT * EXCLUDE (mse) FROM (
        SELECT model, brand_code, {ERROR_METRICS}, avg(prediction - rating) AS bias
        FROM ({_SCORED}) GROUP BY ALL
    )
    """,
    split=BRAND_SPLIT,
    **SPLIT_CTES,
)

NEIGHBOR_COUNT_SWEEP = with_ctes(
    f"""
    SELECT measure, max_neighbors, {ERROR_METRICS}
    FROM (
        SELECT measure, unnest([10, 25, 50, 100]) AS max_neighbors
        FROM (SELECT unnest(['cosine', 'jaccard', 'pearson']) AS measure)
    )
    LEFT JOIN ({_USER_BASED_SCORED.format(lengths=[10, 25, 50, 100])})
        USING (measure, max_neighbors)
    GROUP BY ALL
    """,
    split=SPLIT_GIVEN,
    **SPLIT_CTES,
)

POPULAR_CROSS_VALIDATION = " UNION ALL ".join(
    "FROM ({})".format(
        with_ctes(
            f"SELECT {fold} AS fold, {ERROR_METRICS} FROM ({POPULAR_SCORED})",
            split=f"""
                SELECT *, CASE WHEN draw_rank % 5 <> {fold} THEN 'train'
                               WHEN turn = 1 THEN 'unknown' ELSE 'known' END AS split_role
                FROM ({SHUFFLED_CELLS.format(cells=BRAND_RATINGS)})
            """,
            **SPLIT_CTES,
        )
    )
    for fold in range(5)
)

_SLOPE_ONE_SCORED = """
    SELECT hidden.rating, sum(n * (known.rating + gap)) / sum(n) AS prediction
    FROM (FROM split WHERE split_role = 'unknown') hidden
    LEFT JOIN (FROM split WHERE split_role = 'known') known USING (user_id)
    LEFT JOIN (
        SELECT j.item_id AS one, i.item_id AS other, count(*) AS n, avg(j.rating - i.rating) AS gap
        FROM split j JOIN split i USING (user_id) WHERE j.split_role = 'train' GROUP BY ALL
    ) ON one = hidden.item_id AND other = known.item_id
    GROUP BY user_id, hidden.item_id, hidden.rating
"""

SLOPE_ONE_EVALUATION = " UNION ALL ".join(
    f"SELECT '{name}' AS rating_set, {ERROR_METRICS} FROM ({with_ctes(_SLOPE_ONE_SCORED, split=split)})"
    for name, split in {"brand": BRAND_SPLIT, "triplets": SPLIT_GIVEN}.items()
)

OFFER_BACKTEST = with_ctes(
    """
    SELECT model, offer_rank, count(*) AS n_offers, count(n_visits) AS n_taken,
           n_taken / n_offers AS take_rate
    FROM (
        SELECT *, (row_number() OVER liking)::INT AS offer_rank FROM offers
        WINDOW liking AS (PARTITION BY model, user_id ORDER BY round(prediction, 9) DESC, item_id)
    )
    LEFT JOIN counts USING (user_id, item_id) GROUP BY model, offer_rank
    """,
    cutoff="SELECT strftime(max(load_date) - INTERVAL 6 MONTH, '%Y%m')::INT FROM point_postings",
    status_then="FROM quality_activity WHERE activity_period < (FROM cutoff)",
    counts=f"""
        SELECT member_id AS user_id, brand_code AS item_id,
               count(*) FILTER (batch < (FROM cutoff)) AS n_visits
        FROM ({with_ctes(DELIVERED_VISITS, quality_activity="FROM status_then")})
        GROUP BY member_id, brand_code
    """,
    cells=f"""
        SELECT user_id, item_id, sum(n_visits) OVER member AS total_visits,
               {SHARE.format(part="n_visits", whole="total_visits")} AS rating
        FROM counts WHERE n_visits > 0
        WINDOW member AS (PARTITION BY user_id) QUALIFY count(*) OVER member > 2
    """,
    candidates=CENTRED.format(cells="FROM cells"),
    targets="FROM candidates",
    offers=f"""
        SELECT 'ubcf_' || measure AS model, user_id, item_id, prediction
        FROM ({NEIGHBOR_PREDICTIONS.format(lengths=[50])})
        UNION ALL
        SELECT 'popular', user_id, item_id, user_mean + item_offset
        FROM (SELECT user_id, avg(rating) user_mean, list(item_id) rated FROM cells GROUP BY ALL)
        JOIN (SELECT item_id, avg(centred) AS item_offset FROM candidates GROUP BY ALL)
            ON NOT list_contains(rated, item_id)
    """,
)
