"""DuckDB reference queries that fully recompute the results of `cotally.queries.updates`."""

from cotally.queries.inputs_sql import (
    RATINGS_CTES,
    LATEST_CHANGES_CTES,
    WORDS_CTES,
    build_recommender_ctes,
    build_saved_counts_ctes,
)

MERGE_WORD_COUNTS = f"""
WITH {WORDS_CTES}, {build_saved_counts_ctes("count_lines")},
added AS (SELECT corpus, word, count(*) AS cnt FROM tokens GROUP BY ALL)
SELECT corpus, word, saved.cnt AS saved_cnt, added.cnt AS new_cnt,
       coalesce(saved.cnt, 0) + coalesce(added.cnt, 0) AS cnt
FROM saved FULL JOIN added USING (corpus, word)
"""

UPSERT_RATINGS = f"""
WITH {RATINGS_CTES}, {LATEST_CHANGES_CTES}
SELECT user_id, item_id, coalesce(score, r) AS score,
       CASE WHEN change_id IS NULL THEN 'kept' WHEN r IS NULL THEN 'inserted' ELSE 'updated'
       END AS status
FROM pairs FULL JOIN winners USING (user_id, item_id) WHERE withdrawn IS NOT true
"""

_BEFORE_AND_AFTER = f"""
{RATINGS_CTES}, {LATEST_CHANGES_CTES},
changed AS (
    SELECT user_id, item_id, score FROM usable ANTI JOIN winners USING (user_id, item_id)
    UNION ALL SELECT user_id, item_id, score FROM winners WHERE NOT withdrawn),
{build_recommender_ctes("changed", "new_")}
"""

UPDATE_COOCCURRENCE = f"""
WITH {_BEFORE_AND_AFTER}
SELECT item_a, item_b, coalesce(matrix.co, 0) AS old_co, coalesce(new_matrix.co, 0) AS new_co
FROM matrix FULL JOIN new_matrix USING (item_a, item_b) WHERE item_a < item_b AND old_co != new_co
"""

REFRESH_RECOMMENDATIONS = f"""
WITH {_BEFORE_AND_AFTER}
SELECT new_lists.*, lists.rank AS old_rank FROM new_lists LEFT JOIN lists USING (user_id, item_id)
"""
