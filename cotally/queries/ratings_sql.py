"""DuckDB SQL reference queries for `cotally.queries.ratings`."""

from cotally.queries.inputs_sql import RATING_RECORDS_CTES, RATINGS_CTES

INGEST_RATING_LINES = f"""
WITH {RATING_RECORDS_CTES} SELECT line_id, pos, record, user_id, item_id, score, reason FROM records
"""

UNION_RATING_SOURCES = f"""
WITH {RATING_RECORDS_CTES}, {RATINGS_CTES}
SELECT 'file' AS source, user_id, item_id, score, NULL::TIMESTAMPTZ AS rated_at
FROM records WHERE reason IS NULL
UNION ALL SELECT 'log', user_id, item_id, score, rated_at FROM usable
"""

DEDUPE_RATINGS = f"""
WITH {RATINGS_CTES}
SELECT user_id, item_id, count(*) AS n_ratings, max(score) AS highest_score,
       last(score ORDER BY arrived_at, score) AS latest_score
FROM usable GROUP BY ALL
"""

ITEM_CATALOG = f"""
WITH {RATINGS_CTES}
SELECT item_id, row_number() OVER (ORDER BY item_id) AS item_no, sum(m)::BIGINT AS n_ratings,
       count(*) AS n_users, avg(r) AS mean_score
FROM pairs GROUP BY item_id
"""

BASKET_SIZE_PROFILE = f"""
WITH {RATINGS_CTES},
users AS (SELECT count(*) AS n, count(DISTINCT item_id) AS items FROM usable GROUP BY user_id),
bands AS (
    SELECT (2 ** floor(log2(n)))::BIGINT AS min_size, count(*) AS n_users,
           sum(n)::BIGINT AS n_ratings, sum(n - items)::BIGINT AS n_repeats,
           sum(n * (n - 1))::BIGINT AS n_pairs
    FROM users GROUP BY ALL)
SELECT *, n_pairs / nullif(sum(n_pairs) OVER (), 0) AS pair_share FROM bands
"""

RATING_CORE = f"""
WITH RECURSIVE {RATINGS_CTES},
peeled AS (
    SELECT user_id, item_id, r, true AS strong, false AS settled FROM pairs
    UNION ALL
    SELECT *, bool_and(strong) OVER () FROM (
        SELECT user_id, item_id, r,
               least(count(*) OVER (PARTITION BY user_id),
                     count(*) OVER (PARTITION BY item_id)) >= 5 AS strong
        FROM peeled WHERE peeled.strong AND NOT settled))
SELECT user_id, item_id, r AS score FROM peeled WHERE settled
"""

NEXT_ITEM_TRANSITIONS = f"""
WITH {RATINGS_CTES},
moves AS (
    SELECT item_id AS from_item,
           lead(item_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), item_id) AS to_item
    FROM usable WHERE rated_at IS NOT NULL GROUP BY user_id, item_id)
SELECT from_item, to_item, count(*) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS probability
FROM moves WHERE to_item IS NOT NULL GROUP BY from_item, to_item
"""

USER_BASKET_BLOCKS = f"""
WITH {RATINGS_CTES},
numbered AS (
    SELECT user_id, struct_pack(item_id, score, copies := count(*)) AS entry,
           row_number() OVER (PARTITION BY user_id ORDER BY item_id, score) AS place
    FROM usable GROUP BY user_id, item_id, score)
SELECT user_id, ceil(place / 1000)::INT AS block_no, list(entry ORDER BY place) AS entries
FROM numbered GROUP BY ALL
"""

RATING_HISTORY_JOB = f"""
WITH {RATINGS_CTES},
events AS (
    SELECT user_id, item_id, arrived_at AS moment, NULL AS change_id, score FROM usable
    UNION ALL SELECT user_id, item_id, changed_at, change_id, if(withdrawn, NULL, score)
    FROM rating_changes
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (withdrawn OR isfinite(score))),
states AS (
    SELECT * FROM events QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id, moment ORDER BY change_id DESC NULLS LAST, score DESC) = 1),
turns AS (
    SELECT * FROM states
    QUALIFY score IS DISTINCT FROM lag(score) OVER (PARTITION BY user_id, item_id ORDER BY moment))
SELECT user_id, item_id, count(score) OVER pair::INT AS version, score, moment AS valid_from,
       lead(moment) OVER pair AS valid_to,
       lead(if(score IS NULL, 'withdrawn', 'replaced')) OVER pair AS ended_by
FROM turns WINDOW pair AS (PARTITION BY user_id, item_id ORDER BY moment) QUALIFY score IS NOT NULL
"""
