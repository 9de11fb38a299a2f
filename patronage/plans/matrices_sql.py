"""DuckDB SQL implementations of the rating matrix and holdout jobs."""

from patronage.plans.brands_sql import BRAND_RATINGS
from patronage.plans.merchants_sql import MERCHANT_RATINGS

RATING_MATRIX = """
    SELECT user_id, item_id, sum(rating) AS rating, count(*) AS n_rows FROM rating_triplets
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) GROUP BY ALL
"""

CELLS = f"SELECT user_id, item_id, rating FROM ({RATING_MATRIX})"

_RATING_SETS = {"brand": BRAND_RATINGS, "merchant": MERCHANT_RATINGS, "triplets": CELLS}
MATRIX_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS rating_set, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, count(*) AS n_ratings,
           n_ratings / nullif(n_users * n_items, 0) AS density, avg(rating) AS mean_rating
    FROM ({ratings_sql})
    """ for name, ratings_sql in _RATING_SETS.items())

CENTRED = """
    SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
           if(abs(rating - user_mean) < 1e-9, 0, rating - user_mean) AS centred
    FROM ({cells})
"""

CENTER_RATINGS = CENTRED.format(cells=CELLS)

SPLIT_USERS = f"""
    SELECT user_id, row_number() OVER (ORDER BY md5('5:' || user_id), user_id) AS draw_rank,
           if(draw_rank <= 4 * count(*) OVER () // 5, 'train', 'test') AS split_role
    FROM ({CELLS}) GROUP BY user_id
"""

SHUFFLED_CELLS = """
    SELECT *, count(DISTINCT user_id) OVER () AS n_users,
           dense_rank() OVER (ORDER BY md5('5:' || user_id), user_id) AS draw_rank,
           row_number() OVER (
               PARTITION BY user_id ORDER BY md5('5:' || user_id || ':' || item_id), item_id
           ) AS turn
    FROM ({cells})
"""

ALL_BUT_ONE = f"""
    SELECT * EXCLUDE (n_users, draw_rank, turn),
           CASE WHEN draw_rank <= 4 * n_users // 5 THEN 'train'
                WHEN turn = 1 THEN 'unknown' ELSE 'known' END AS split_role
    FROM ({SHUFFLED_CELLS})
"""

SPLIT_GIVEN = ALL_BUT_ONE.format(cells=CELLS)

SPLIT_GIVEN_N = f"""
    SELECT user_id, item_id, rating,
           CASE WHEN draw_rank <= 7 * n_users // 10 THEN 'train'
                WHEN turn <= 3 THEN 'known' ELSE 'unknown' END AS split_role
    FROM ({SHUFFLED_CELLS.format(cells=CELLS)})
"""

HELD_OUT_CELLS = """
    SELECT user_id, item_id, rating,
           if(row_number() OVER (ORDER BY md5('1:' || user_id || ':' || item_id), user_id, item_id)
                  <= 5 * round(count(DISTINCT user_id) OVER () / 5), 'test', 'train') AS split_role
    FROM ({cells})
"""

SPLIT_ROWS = HELD_OUT_CELLS.format(cells=CELLS)
