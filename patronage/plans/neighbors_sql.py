"""DuckDB SQL implementations of the nearest-neighbour jobs, brute-forcing all overlapping pairs."""

from patronage.plans.brands_sql import BRAND_RATINGS
from patronage.plans.compose_sql import with_ctes
from patronage.plans.matrices_sql import ALL_BUT_ONE, CENTER_RATINGS, CENTRED
from patronage.plans.merchants_sql import MERCHANT_RATINGS
from patronage.plans.popular_sql import FIRST_NINE_ITEMS

# Expects `targets` and `candidates` CTEs containing mean-centred ratings.
SIMILARITIES = """
    SELECT x.user_id, y.user_id AS neighbor_id, count(*) AS n_common,
           CASE WHEN sqrt(least(sum(x.centred ^ 2), sum(y.centred ^ 2))) >= 1e-9
                THEN sum(x.centred * y.centred) / sqrt(sum(x.centred ^ 2) * sum(y.centred ^ 2))
           END AS cosine,
           count(*) / (x.n + y.n - count(*)) AS jaccard,
           CASE WHEN least(stddev_pop(x.rating), stddev_pop(y.rating)) >= 1e-9
                THEN corr(x.rating, y.rating) END AS pearson
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM targets) x
    JOIN (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM candidates) y USING (item_id)
    WHERE x.user_id <> y.user_id
    GROUP BY x.user_id, y.user_id, x.n, y.n
"""

RANKED_NEIGHBORS = f"""
    SELECT measure, user_id,
           (row_number() OVER (PARTITION BY measure, user_id
                               ORDER BY round(score, 9) DESC, neighbor_id))::INT AS neighbor_rank,
           neighbor_id, round(score, 9) AS similarity, n_common
    FROM ({SIMILARITIES}) UNPIVOT (score FOR measure IN (cosine, jaccard, pearson))
    WHERE round(score, 9) > 0
"""

# Predict ratings for the target users' unrated items, for each neighbourhood size in `lengths`.
NEIGHBOR_PREDICTIONS = f"""
    SELECT measure, max_neighbors, n.user_id, c.item_id, count(*) AS n_neighbors,
           any_value(own_mean) + sum(similarity * c.centred) / sum(similarity) AS prediction
    FROM (SELECT *, unnest({{lengths}}) AS max_neighbors FROM ({RANKED_NEIGHBORS})) n
    JOIN candidates c ON c.user_id = neighbor_id
    JOIN (SELECT user_id, avg(rating) own_mean, list(item_id) rated FROM targets GROUP BY ALL) t
        ON t.user_id = n.user_id
    WHERE neighbor_rank <= max_neighbors AND NOT list_contains(rated, c.item_id)
    GROUP BY ALL
"""

_TOP_50_NEIGHBOR_PREDICTIONS = NEIGHBOR_PREDICTIONS.format(lengths=[50])

_TOP_50_NEIGHBORS = f"{RANKED_NEIGHBORS} QUALIFY neighbor_rank <= 50"
_BRAND_CELLS = CENTRED.format(cells=BRAND_RATINGS)

NEIGHBORS_BY_MEASURE = with_ctes(
    _TOP_50_NEIGHBORS, candidates=CENTER_RATINGS, targets="FROM candidates"
)
_MEMBERS_BY_MEASURE = with_ctes(
    _TOP_50_NEIGHBORS, candidates=_BRAND_CELLS, targets="FROM candidates"
)

_ONE_MEASURE = "SELECT * EXCLUDE (measure) FROM ({}) WHERE measure = '{}'"
NEIGHBORS_COSINE = _ONE_MEASURE.format(NEIGHBORS_BY_MEASURE, "cosine")
NEIGHBORS_JACCARD = _ONE_MEASURE.format(NEIGHBORS_BY_MEASURE, "jaccard")
NEIGHBORS_PEARSON = _ONE_MEASURE.format(NEIGHBORS_BY_MEASURE, "pearson")
MEMBERS_BY_COSINE = _ONE_MEASURE.format(_MEMBERS_BY_MEASURE, "cosine")
MEMBERS_BY_JACCARD = _ONE_MEASURE.format(_MEMBERS_BY_MEASURE, "jaccard")
MEMBERS_BY_PEARSON = _ONE_MEASURE.format(_MEMBERS_BY_MEASURE, "pearson")

# Mean-centred ratings from `split`: test users' known ratings and training users' ratings.
SPLIT_CTES = {
    "targets": CENTRED.format(cells="FROM split WHERE split_role = 'known'"),
    "candidates": CENTRED.format(cells="FROM split WHERE split_role = 'train'"),
}

BRAND_SPLIT = ALL_BUT_ONE.format(cells=BRAND_RATINGS)

BRAND_NEIGHBORS = with_ctes(_TOP_50_NEIGHBORS, split=BRAND_SPLIT, **SPLIT_CTES)

UBCF_PREDICT = with_ctes(
    """
    SELECT member_id, brand_code, user_id, item_id, n_neighbors, prediction FROM votes
    JOIN (SELECT DISTINCT user_id, member_id FROM candidates) USING (user_id)
    JOIN (SELECT DISTINCT item_id, brand_code FROM candidates) USING (item_id)
    WHERE measure = 'pearson'
    """,
    candidates=_BRAND_CELLS,
    targets="FROM candidates",
    votes=_TOP_50_NEIGHBOR_PREDICTIONS,
)

UBCF_SELECTED_USERS = with_ctes(
    f"""
    SELECT measure, user_id, {FIRST_NINE_ITEMS}
    FROM (SELECT DISTINCT unnest(['cosine', 'jaccard', 'pearson']) AS measure, user_id FROM targets)
    LEFT JOIN votes USING (measure, user_id) GROUP BY ALL
    """,
    candidates=_BRAND_CELLS,
    targets="FROM candidates WHERE user_id BETWEEN 1 AND 10",
    votes=_TOP_50_NEIGHBOR_PREDICTIONS,
)

MERCHANT_RECOMMENDATIONS = with_ctes(
    """
    SELECT member_id, (row_number() OVER (
               PARTITION BY member_id ORDER BY round(prediction, 9) DESC, item_id
           ))::INT AS item_rank,
           merchant, prediction
    FROM votes
    JOIN (SELECT DISTINCT user_id, member_id FROM candidates) USING (user_id)
    JOIN (SELECT DISTINCT item_id, merchant FROM candidates) USING (item_id)
    WHERE measure = 'cosine' AND merchant IS NOT NULL QUALIFY item_rank <= 10
    """,
    candidates=CENTRED.format(cells=MERCHANT_RATINGS),
    targets="FROM candidates",
    votes=_TOP_50_NEIGHBOR_PREDICTIONS,
)
