"""DuckDB SQL reference queries for `cotally.queries.items`."""

from cotally.queries.inputs_sql import RATINGS_CTES

ITEM_COOCCURRENCE = f"WITH {RATINGS_CTES} SELECT item_a, item_b, co FROM matrix"

SIMILAR_ITEMS_JACCARD = f"""
WITH {RATINGS_CTES},
ratios AS (
    SELECT matrix.*, n_shared / (a.n_users + b.n_users - n_shared) AS similarity
    FROM matrix JOIN audiences a ON a.item_id = item_a JOIN audiences b ON b.item_id = item_b
    WHERE item_a != item_b)
SELECT item_a AS item_id,
       row_number() OVER (PARTITION BY item_a ORDER BY similarity DESC, item_b)::INT AS rank,
       item_b AS neighbour_id, n_shared, similarity
FROM ratios QUALIFY rank <= 10
"""

ITEM_ADJUSTED_COSINE = f"""
WITH {RATINGS_CTES},
centred AS (
    SELECT *, (count(*) OVER own * r::DECIMAL(18, 9) - sum(r::DECIMAL(18, 9)) OVER own)::DOUBLE
              / count(*) OVER own AS d
    FROM pairs WINDOW own AS (PARTITION BY user_id))
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_shared,
       round(sum(a.d * b.d) / nullif(sqrt(sum(a.d ** 2) * sum(b.d ** 2)), 0), 12) AS similarity
FROM centred a JOIN centred b USING (user_id) WHERE a.item_id < b.item_id
GROUP BY ALL HAVING n_shared >= 5
"""

ASSOCIATION_RULES = f"""
WITH {RATINGS_CTES}, everyone AS (SELECT count(DISTINCT user_id) AS users FROM pairs)
SELECT item_a AS antecedent, item_b AS consequent, n_shared AS n_both, n_both / users AS support,
       n_both / a.n_users AS confidence, confidence * users / b.n_users AS lift
FROM matrix JOIN audiences a ON a.item_id = item_a JOIN audiences b ON b.item_id = item_b, everyone
WHERE item_a != item_b AND n_both >= 5 AND 10 * n_both >= a.n_users
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {RATINGS_CTES},
everyone AS (
    SELECT count(DISTINCT user_id) AS users, greatest(5, users / 100) AS enough FROM pairs),
frequent AS MATERIALIZED (
    SELECT * FROM pairs, everyone QUALIFY count(*) OVER (PARTITION BY item_id) >= enough),
held AS (
    SELECT user_id, [item_id] AS item_ids FROM frequent
    UNION ALL
    SELECT user_id, list_append(item_ids, item_id) FROM held JOIN frequent USING (user_id)
    WHERE len(item_ids) < 4 AND item_id > item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= enough)
SELECT item_ids, len(item_ids)::INT AS n_items, count(*) AS n_users, n_users / users AS support
FROM held, everyone WHERE n_items >= 2 GROUP BY item_ids, users
"""

BOUGHT_TOGETHER = """
WITH baskets AS (SELECT l_orderkey, l_partkey, count(*) AS m FROM lineitem GROUP BY ALL),
cells AS (
    SELECT a.l_partkey AS item_id, b.l_partkey AS neighbour_id, sum(a.m * b.m)::BIGINT AS co
    FROM baskets a JOIN baskets b USING (l_orderkey) WHERE a.l_partkey != b.l_partkey GROUP BY ALL)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY co DESC, neighbour_id)::INT AS rank,
       neighbour_id, co
FROM cells QUALIFY rank <= 5
"""

ITEM_COMPONENTS = f"""
WITH RECURSIVE {RATINGS_CTES},
labels (item_id, component) USING KEY (item_id) AS (
    SELECT item_id, item_id FROM audiences
    UNION ALL
    SELECT item_b, min(changed.component)
    FROM labels changed JOIN matrix ON changed.item_id = item_a
    JOIN recurring.labels held ON held.item_id = item_b
    WHERE changed.component < held.component GROUP BY item_b),
sizes AS (
    SELECT component, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users
    FROM labels JOIN pairs USING (item_id) GROUP BY component)
SELECT item_id, component, n_items, n_users FROM labels JOIN sizes USING (component)
"""

ITEM_PAGERANK = f"""
WITH RECURSIVE {RATINGS_CTES},
moves AS MATERIALIZED (
    SELECT item_a, item_b, co / sum(co) OVER (PARTITION BY item_a) AS chance
    FROM matrix WHERE item_a != item_b
    UNION ALL SELECT item_id, item_id, 0 FROM audiences),
walk AS (
    SELECT 0 AS step, item_id, 1 / count(*) OVER () AS centrality FROM audiences
    UNION ALL
    SELECT step + 1, item_b, walked + (1 - sum(walked) OVER ()) / count(*) OVER ()
    FROM (SELECT step, item_b, 0.85 * sum(centrality * chance) AS walked
          FROM walk JOIN moves ON item_id = item_a WHERE step < 200 GROUP BY ALL))
SELECT item_id, centrality FROM walk WHERE step = 200
"""

ITEM_COMMUNITIES = f"""
WITH RECURSIVE {RATINGS_CTES},
picks AS ({SIMILAR_ITEMS_JACCARD}),
voters AS MATERIALIZED (
    SELECT item_id, neighbour_id FROM picks
    UNION SELECT neighbour_id, item_id FROM picks
    UNION SELECT item_id, item_id FROM audiences),
labels AS (
    SELECT 0 AS step, item_id, item_id AS community FROM audiences
    UNION ALL
    SELECT step + 1, neighbour_id, community FROM labels JOIN voters USING (item_id)
    WHERE step < 10 GROUP BY step, neighbour_id, community
    QUALIFY row_number() OVER (PARTITION BY neighbour_id ORDER BY count(*) DESC, community) = 1)
SELECT item_id, community, count(*) OVER (PARTITION BY community) AS n_items
FROM labels WHERE step = 10
"""

VISIT_COOCCURRENCE = f"""
WITH {RATINGS_CTES},
paused AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER history > 1800000000 AS after_pause
    FROM usable WHERE rated_at IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY rated_at)),
visits AS (
    SELECT user_id, item_id,
           count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit
    FROM paused)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS co
FROM visits a JOIN visits b USING (user_id, visit) WHERE a.item_id < b.item_id GROUP BY ALL
"""

SIGNIFICANT_ITEM_PAIRS = f"""
WITH {RATINGS_CTES},
counted AS (
    SELECT item_a, item_b, n_shared, a.n_users AS n_a, b.n_users AS n_b,
           (SELECT count(DISTINCT user_id) FROM pairs) AS n
    FROM matrix JOIN audiences a ON a.item_id = item_a JOIN audiences b ON b.item_id = item_b
    WHERE item_a < item_b),
cells AS (
    SELECT *, unnest([n_shared, n_a - n_shared, n_b - n_shared, n - n_a - n_b + n_shared]) AS seen,
           unnest([n_a * n_b, n_a * (n - n_b), (n - n_a) * n_b, (n - n_a) * (n - n_b)]) / n AS due
    FROM counted WHERE n_shared * n > n_a * n_b)
SELECT item_a, item_b, n_shared, n_a * n_b / n AS expected,
       2 * sum(seen * ln(seen / due)) AS surprise
FROM cells WHERE seen > 0 GROUP BY ALL HAVING surprise >= 10.83
"""

ACCOUNT_INFLUENCE_AUDIT = f"""
WITH {RATINGS_CTES},
parts AS (
    SELECT user_id, a.m * b.m AS part, count(*) OVER cell AS n, sum(a.m * b.m) OVER cell AS co
    FROM pairs a JOIN pairs b USING (user_id) WHERE a.item_id < b.item_id
    WINDOW cell AS (PARTITION BY a.item_id, b.item_id))
SELECT user_id, coalesce(sum(part), 0)::BIGINT AS weight,
       weight / (SELECT sum(part) FROM parts) AS weight_share, count(*) FILTER (n = 1) AS n_sole,
       count(*) FILTER (n >= 5 AND 2 * part > co) AS n_dominated
FROM (SELECT DISTINCT user_id FROM pairs) LEFT JOIN parts USING (user_id) GROUP BY user_id
"""
