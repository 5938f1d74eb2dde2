"""Common table expressions (CTEs) shared by the reference SQL queries."""

WORDS_CTES = r"""
line_words AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS words,
           (written_at AT TIME ZONE 'UTC')::DATE AS written_on,
           (arrived_at AT TIME ZONE 'UTC')::DATE AS load_date
    FROM corpus_lines),
tokens AS (
    SELECT * EXCLUDE (text, words), unnest(words) AS word, generate_subscripts(words, 1)::INT AS pos
    FROM line_words),
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
content AS (SELECT * FROM tokens ANTI JOIN stop USING (word)),
corpus_counts AS (SELECT corpus, word, count(*) AS cnt FROM content GROUP BY ALL),
common AS (
    SELECT word, a.cnt AS cnt_a, b.cnt AS cnt_b, least(a.cnt, b.cnt) AS cnt
    FROM corpus_counts a JOIN corpus_counts b USING (word)
    WHERE a.corpus = 'a' AND b.corpus = 'b')
"""

RATING_RECORDS_CTES = r"""
split_records AS (
    SELECT line_id, file_name, generate_subscripts(found, 1)::INT AS pos, unnest(found) AS record
    FROM (SELECT *, regexp_extract_all(text, '[^ \t\n\r\f]+') AS found FROM rating_lines)),
judged_records AS (
    SELECT *, string_split(record, ',') AS f, CASE
        WHEN len(f) < 3 THEN 'short'
        WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL
            THEN 'user'
        WHEN f[2] = '' THEN 'item'
        WHEN NOT regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            OR NOT coalesce(isfinite(try_cast(f[3] AS DOUBLE)), false) THEN 'score' END AS reason
    FROM split_records),
records AS (
    SELECT * EXCLUDE (f), if(reason IS NULL, try_cast(f[1] AS BIGINT), NULL) AS user_id,
           if(reason IS NULL, f[2], NULL) AS item_id,
           if(reason IS NULL, try_cast(f[3] AS DOUBLE), NULL) AS score
    FROM judged_records)
"""

LATEST_CHANGES_CTES = """
winners AS (
    SELECT * FROM rating_changes
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (withdrawn OR isfinite(score))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1)
"""

OFFERS_CTES = """
offers AS (
    SELECT request_id, user_id, requested_at, item_id, min(place) AS place
    FROM (SELECT *, unnest(candidates) AS item_id, generate_subscripts(candidates, 1) AS place
          FROM score_requests)
    WHERE item_id IS NOT NULL GROUP BY ALL),
open_offers AS (SELECT * FROM offers ANTI JOIN pairs USING (user_id, item_id))
"""


def build_saved_counts_ctes(lines_table: str) -> str:
    """Build the `saved` CTE, which sums a table's well-formed count lines per corpus and word."""
    return rf"""
saved AS (
    SELECT corpus, split_part(text, chr(9), 1) AS word,
           sum(try_cast(split_part(text, chr(9), 2) AS BIGINT))::BIGINT AS cnt
    FROM {lines_table} WHERE regexp_full_match(text, '[^\t]+\t[+-]?[0-9]+')
    GROUP BY ALL HAVING cnt IS NOT NULL)
"""


def build_recommender_ctes(ratings_table: str = "ratings", prefix: str = "") -> str:
    """Build the recommender pipeline CTEs for a ratings table, from `usable` through `lists`."""
    return f"""
{prefix}usable AS (
    SELECT * FROM {ratings_table} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)),
{prefix}pairs AS (
    SELECT user_id, item_id, count(*) AS m, max(score) AS r FROM {prefix}usable GROUP BY ALL),
{prefix}audiences AS (SELECT item_id, count(*) AS n_users FROM {prefix}pairs GROUP BY ALL),
{prefix}matrix AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_shared,
           sum(a.m * (b.m - (a.item_id = b.item_id)::INT))::BIGINT AS co
    FROM {prefix}pairs a JOIN {prefix}pairs b USING (user_id) GROUP BY ALL),
{build_scoring_ctes(f"{prefix}pairs", f"{prefix}matrix", prefix)}
"""


def build_scoring_ctes(pairs_table: str, matrix_table: str, prefix: str) -> str:
    """Build the `scores` (related unrated items) and top-10 `lists` CTEs from pairs and a matrix."""
    return f"""
{prefix}scores AS (
    SELECT * FROM (SELECT user_id, item_b AS item_id, sum(r * co) AS score
                   FROM {pairs_table} p JOIN {matrix_table} ON p.item_id = item_a GROUP BY user_id, item_b)
    ANTI JOIN {pairs_table} USING (user_id, item_id)),
{prefix}lists AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
           item_id, score
    FROM {prefix}scores WHERE score > 0 QUALIFY rank <= 10)
"""


RATINGS_CTES = build_recommender_ctes()
