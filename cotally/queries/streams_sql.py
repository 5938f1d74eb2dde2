"""DuckDB SQL batch reference queries for the final results of `cotally.queries.streams`."""

from cotally.queries.inputs_sql import (
    OFFERS_CTES,
    RATING_RECORDS_CTES,
    RATINGS_CTES,
    LATEST_CHANGES_CTES,
    WORDS_CTES,
)

STREAM_WORD_COUNT = f"""
WITH {WORDS_CTES}
SELECT word, count(*) AS cnt, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM tokens GROUP BY word
"""

STREAM_TOP_COMMON_WORDS = f"""
WITH {WORDS_CTES}
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INT AS rank, word, cnt, cnt_a, cnt_b
FROM common QUALIFY rank <= 20
"""

STREAM_DAILY_TOP_WORDS = f"""
WITH {WORDS_CTES}
SELECT written_on,
       row_number() OVER (PARTITION BY written_on ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS cnt
FROM content WHERE arrived_at AT TIME ZONE 'UTC' <= written_on + INTERVAL 25 HOURS
GROUP BY written_on, word QUALIFY rank <= 20
"""

STREAM_RATING_INGEST = f"""
WITH {RATING_RECORDS_CTES},
files AS (SELECT file_name, count(*) AS n_lines FROM rating_lines GROUP BY file_name)
SELECT file_name, n_lines, count(score) AS n_valid, count(reason) AS n_rejected,
       coalesce(sum(score), 0) AS score_sum
FROM files LEFT JOIN records USING (file_name) GROUP BY ALL
"""

STREAM_LATEST_RATINGS = f"""
WITH {LATEST_CHANGES_CTES}
SELECT user_id, item_id, score, change_id, changed_at FROM winners WHERE NOT withdrawn
"""

STREAM_COOCCURRENCE = (
    f"WITH {RATINGS_CTES} SELECT item_a, item_b, co FROM matrix WHERE item_a < item_b"
)

STREAM_ITEM_TRENDS = f"""
WITH {RATINGS_CTES},
windowed AS (
    SELECT to_timestamp((floor(epoch(rated_at) / 21600) - unnest([0, 1, 2, 3])) * 21600)
               AS window_start, user_id, item_id
    FROM usable WHERE rated_at IS NOT NULL),
counts AS (
    SELECT window_start, item_id, count(DISTINCT user_id) AS n_users FROM windowed GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_users DESC, item_id)::INT AS rank,
       item_id, n_users
FROM counts QUALIFY rank <= 10
"""

STREAM_RATING_SESSIONS = f"""
WITH {RATINGS_CTES},
paused AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (
        PARTITION BY user_id ORDER BY rated_at) > 30 * 60 * 1000000 AS after_pause
    FROM usable WHERE rated_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit
    FROM paused)
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n_ratings,
       count(DISTINCT item_id) AS n_items
FROM numbered GROUP BY user_id, visit
"""

STREAM_SERVE_REQUESTS = f"""
WITH {RATINGS_CTES}, {OFFERS_CTES},
best AS (
    SELECT request_id, item_id, coalesce(score, 0) AS score
    FROM open_offers LEFT JOIN scores USING (user_id, item_id) LEFT JOIN audiences USING (item_id)
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY coalesce(score, 0) DESC, coalesce(n_users, 0) DESC, item_id) = 1)
SELECT DISTINCT request_id, user_id, item_id, score
FROM score_requests LEFT JOIN best USING (request_id)
"""

STREAM_REQUEST_CONVERSIONS = f"""
WITH {RATINGS_CTES}
SELECT request_id, count(DISTINCT item_id) AS n_converted, min(rated_at) AS first_rated_at
FROM score_requests asked
LEFT JOIN usable ON usable.user_id = asked.user_id AND list_contains(candidates, item_id)
    AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
GROUP BY request_id
"""
