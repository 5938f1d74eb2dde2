"""DuckDB SQL reference queries for `cotally.queries.recommendations`."""

from cotally.queries.inputs_sql import (
    OFFERS_CTES,
    RATINGS_CTES,
    build_recommender_ctes,
    build_scoring_ctes,
)
from cotally.queries.items_sql import SIMILAR_ITEMS_JACCARD

RECOMMEND_TOP_N = f"WITH {RATINGS_CTES} SELECT * FROM lists"

RECOMMEND_REQUESTED_USERS = f"""
WITH {RATINGS_CTES} SELECT * FROM scores SEMI JOIN score_requests USING (user_id)
"""

RECOMMEND_TIME_DECAYED = f"""
WITH {RATINGS_CTES},
newest AS (SELECT epoch_us(max(arrived_at)) AS now FROM usable),
decayed AS (
    SELECT user_id, item_id,
           max(score) / 2 ** (min(now - epoch_us(arrived_at)) // (14 * 86400000000)) AS r
    FROM usable, newest GROUP BY ALL),
{build_scoring_ctes("decayed", "matrix", "decayed_")}
SELECT * FROM decayed_lists
"""

RECOMMEND_PRUNED_MATRIX = f"""
WITH purchases AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id, l_quantity AS score
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey),
{build_recommender_ctes("purchases")},
pruned AS (
    SELECT * FROM matrix WHERE item_a != item_b
    QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY co DESC, item_b) <= 50),
{build_scoring_ctes("pairs", "pruned", "pruned_")}
SELECT * FROM pruned_lists
"""

RANDOM_WALK_RECOMMEND = f"""
WITH RECURSIVE {RATINGS_CTES},
links AS MATERIALIZED (
    SELECT item_id, neighbour_id, 0.85::DOUBLE / count(*) OVER (PARTITION BY item_id) AS part
    FROM ({SIMILAR_ITEMS_JACCARD})),
starts AS MATERIALIZED (
    SELECT user_id, item_id, 1 / count(*) OVER (PARTITION BY user_id) AS mass
    FROM pairs SEMI JOIN score_requests USING (user_id)),
walk AS (
    SELECT 0 AS step, * FROM starts
    UNION ALL
    SELECT step + 1, user_id, item_id, sum(mass) FROM (
        SELECT step, user_id, neighbour_id AS item_id, mass * part AS mass
        FROM walk JOIN links USING (item_id)
        UNION ALL
        SELECT step, user_id, item_id, 0.15 * starts.mass
        FROM walk JOIN starts USING (user_id, item_id))
    WHERE step < 5 GROUP BY step, user_id, item_id)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(mass, 12) DESC, item_id)::INT AS rank,
       item_id, mass
FROM walk ANTI JOIN pairs USING (user_id, item_id) WHERE step = 5 QUALIFY rank <= 10
"""

POPULAR_UNRATED_ITEMS = f"""
WITH {RATINGS_CTES},
users AS (SELECT user_id FROM pairs UNION SELECT user_id FROM score_requests)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, item_id)::INT AS rank,
       item_id, n_users
FROM (FROM users, audiences) ANTI JOIN pairs USING (user_id, item_id)
WHERE user_id IS NOT NULL QUALIFY rank <= 10
"""

ITEM_AUDIENCE = f"""
WITH {RATINGS_CTES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 100
"""


def _build_terms_ctes(candidates: str) -> str:
    return f"""
asked AS (SELECT DISTINCT user_id, item_id FROM {candidates} WHERE user_id IS NOT NULL),
terms AS (
    SELECT user_id, asked.item_id, item_a AS rated_item, co, r AS rating, co * r AS contribution
    FROM asked JOIN pairs USING (user_id)
    JOIN matrix ON item_a = pairs.item_id AND item_b = asked.item_id)
"""


EXPLAIN_RECOMMENDATIONS = f"""
WITH {RATINGS_CTES}, {_build_terms_ctes("lists")}
SELECT user_id, item_id, score,
       first(rated_item ORDER BY contribution DESC, rated_item) AS because_item,
       max(contribution) AS contribution, count(*) AS n_reasons
FROM lists JOIN terms USING (user_id, item_id) GROUP BY ALL
"""

SCORE_CONTRIBUTIONS = f"WITH {RATINGS_CTES}, {OFFERS_CTES}, {_build_terms_ctes('open_offers')} SELECT * FROM terms"

PREDICT_WEIGHTED_MEAN = f"""
WITH {RATINGS_CTES}, {OFFERS_CTES}, {_build_terms_ctes("open_offers")}
SELECT user_id, item_id, coalesce(sum(co), 0)::BIGINT AS weight,
       sum(contribution) / sum(co) AS prediction
FROM asked LEFT JOIN terms USING (user_id, item_id) GROUP BY ALL
"""

RERANK_CANDIDATES = f"""
WITH {RATINGS_CTES}, {OFFERS_CTES}
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY coalesce(score, 0) DESC, place)::INT AS rank,
       item_id, coalesce(score, 0) AS score
FROM open_offers LEFT JOIN scores USING (user_id, item_id)
"""

HIDDEN_PAIRS = """
hidden AS (
    SELECT user_id, item_id, max(score) AS r FROM usable GROUP BY user_id, item_id
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
        AND row_number() OVER (
            PARTITION BY user_id ORDER BY min(arrived_at) DESC, item_id DESC) = 1)
"""

HOLDOUT_HIT_RATE = f"""
WITH {RATINGS_CTES}, {HIDDEN_PAIRS},
shown AS (FROM usable ANTI JOIN hidden USING (user_id, item_id)),
{build_recommender_ctes("shown", "trained_")},
found AS (SELECT user_id, rank FROM hidden LEFT JOIN trained_lists USING (user_id, item_id))
SELECT k::INT AS k, count(user_id) AS n_users, count(*) FILTER (rank <= k) AS hits,
       hits / nullif(n_users, 0) AS hit_rate,
       sum(if(rank <= k, 1 / log2(rank + 1), 0)) / nullif(n_users, 0) AS ndcg
FROM range(1, 11) lengths (k) LEFT JOIN found ON true GROUP BY k
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {RATINGS_CTES}
SELECT item_id, n_users, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
       n_lists / nullif((SELECT count(DISTINCT user_id) FROM pairs) - n_users, 0) AS exposure
FROM audiences LEFT JOIN lists USING (item_id) GROUP BY item_id, n_users
"""

RECOMMEND_ALL_ITEMS = f"""
WITH {RATINGS_CTES}
SELECT user_id, item_id, coalesce(score, 0) AS score
FROM (FROM (SELECT DISTINCT user_id FROM pairs), audiences)
ANTI JOIN pairs USING (user_id, item_id) LEFT JOIN scores USING (user_id, item_id)
"""

CANDIDATE_SCORES = f"""
WITH {RATINGS_CTES}, {OFFERS_CTES}
SELECT DISTINCT user_id, item_id, coalesce(score, 0) AS score
FROM open_offers LEFT JOIN scores USING (user_id, item_id) WHERE user_id IS NOT NULL
"""

REQUEST_BACKTEST_JOB = f"""
WITH {RATINGS_CTES}, {OFFERS_CTES},
known AS (
    SELECT asked_on, user_id, item_id, count(*) AS m, max(score) AS r
    FROM (SELECT DISTINCT requested_at::DATE AS asked_on FROM offers)
    JOIN usable ON arrived_at::DATE < asked_on GROUP BY ALL),
cells AS (
    SELECT asked_on, a.item_id, b.item_id AS rated, sum(a.m * b.m) AS co
    FROM known a JOIN known b USING (asked_on, user_id) GROUP BY ALL),
choices AS (
    SELECT * FROM (SELECT *, requested_at::DATE AS asked_on FROM offers WHERE user_id IS NOT NULL)
    ANTI JOIN known USING (asked_on, user_id, item_id)),
sums AS (
    SELECT request_id, item_id, sum(r * co) AS score
    FROM choices JOIN (SELECT * RENAME (item_id AS rated) FROM known) USING (asked_on, user_id)
    JOIN cells USING (asked_on, item_id, rated) GROUP BY ALL),
fans AS (SELECT asked_on, item_id, count(*) AS n FROM known GROUP BY ALL),
judged AS (
    SELECT request_id, item_id, place, coalesce(score, 0) AS points, coalesce(n, 0) AS n,
           EXISTS (FROM usable u WHERE u.user_id = choices.user_id AND u.item_id = choices.item_id
                   AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR) AS rated
    FROM choices LEFT JOIN sums USING (request_id, item_id)
    LEFT JOIN fans USING (asked_on, item_id))
SELECT request_id, first(item_id ORDER BY points DESC, place) AS item_id, max(points) AS score,
       first(rated ORDER BY points DESC, place) AS hit,
       first(item_id ORDER BY n DESC, place) AS popular_item,
       first(rated ORDER BY n DESC, place) AS popular_hit
FROM judged GROUP BY request_id
"""

ALLOCATE_OFFERS = f"""
WITH RECURSIVE {RATINGS_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS choice,
           row_number() OVER (ORDER BY score DESC, user_id, item_id) AS turn
    FROM scores WHERE score > 0),
quota AS (SELECT ceil(count(DISTINCT user_id) / 50) AS most FROM pairs),
made(turn, users, items) AS (
    SELECT 0::BIGINT, []::BIGINT[], []::VARCHAR[]
    UNION ALL (
        SELECT ranked.turn, list_append(users, user_id), list_append(items, item_id)
        FROM made, ranked, quota
        WHERE ranked.turn > made.turn AND NOT list_contains(users, user_id)
          AND len(list_filter(items, lambda item: item = item_id)) < most
        QUALIFY ranked.turn = min(ranked.turn) OVER ()))
SELECT user_id, item_id, score, choice FROM ranked SEMI JOIN made USING (turn)
"""
