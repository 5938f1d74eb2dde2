"""DuckDB reference SQL for the queries in `cotally.queries.corpora`."""

from cotally.queries.corpora import DOCUMENT_STOP_WORDS
from cotally.queries.inputs_sql import WORDS_CTES, build_saved_counts_ctes

COMMON_WORDS = f"WITH {WORDS_CTES} SELECT * FROM common"

TOP_K_COMMON_WORDS = f"""
WITH {WORDS_CTES}
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INT AS rank, cnt, word
FROM common QUALIFY rank <= 20
"""

CORPUS_EXCLUSIVE_WORDS = f"""
WITH {WORDS_CTES}
SELECT word, corpus, cnt FROM corpus_counts ANTI JOIN common USING (word)
WHERE corpus IN ('a', 'b')
"""

COMMON_WORDS_ALL_CORPORA = f"""
WITH {WORDS_CTES}
SELECT word, min(cnt) AS cnt, sum(cnt)::BIGINT AS total,
       first(corpus ORDER BY cnt, corpus) AS rarest_corpus
FROM corpus_counts GROUP BY word HAVING count(*) = (SELECT count(DISTINCT corpus) FROM corpus_lines)
"""

SOURCE_PAIR_COMMON_WORDS = rf"""
WITH counts AS (
    SELECT source, word, count(*) AS cnt
    FROM (SELECT source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
    WHERE word NOT IN {tuple(DOCUMENT_STOP_WORDS)} GROUP BY ALL)
SELECT a.source AS source_a, b.source AS source_b,
       row_number() OVER (
           PARTITION BY a.source, b.source ORDER BY least(a.cnt, b.cnt) DESC, word)::INT AS rank,
       word, least(a.cnt, b.cnt) AS cnt
FROM counts a JOIN counts b USING (word) WHERE a.source < b.source QUALIFY rank <= 20
"""

CORPUS_OVERLAP_MATRIX = f"""
WITH {WORDS_CTES},
corpora AS (SELECT DISTINCT corpus FROM corpus_counts),
sides AS (
    SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, word,
           if(count(*) = 2, min(cnt), 0) AS smaller, max(cnt) AS larger
    FROM corpora a JOIN corpora b ON a.corpus < b.corpus
    JOIN corpus_counts c ON c.corpus IN (a.corpus, b.corpus) GROUP BY ALL)
SELECT corpus_a, corpus_b, count(*) FILTER (smaller > 0) AS shared_words,
       sum(smaller)::BIGINT AS common_cnt, shared_words / count(*) AS jaccard,
       common_cnt / sum(larger) AS weighted_jaccard
FROM sides GROUP BY corpus_a, corpus_b
"""

CORPUS_KEYWORDS = f"""
WITH {WORDS_CTES},
compared AS (
    SELECT *, (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS other_cnt,
           sum(cnt) OVER (PARTITION BY corpus) AS n, sum(cnt) OVER () - n AS rest,
           (cnt + other_cnt) / (n + rest) AS p
    FROM corpus_counts)
SELECT corpus, word, cnt, other_cnt,
       2 * (cnt * ln(cnt / (n * p))
            + if(other_cnt = 0, 0, other_cnt * ln(other_cnt / (rest * p)))) AS keyness
FROM compared WHERE cnt * rest > other_cnt * n AND keyness >= 10.83
"""

WEEKLY_RISING_WORDS = f"""
WITH {WORDS_CTES},
weekly AS (
    SELECT date_trunc('week', written_on)::DATE AS week_start, word, count(*) AS cnt
    FROM content WHERE written_on IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT this.*, coalesce(prior.cnt, 0) AS prev_cnt, (this.cnt + 1) / (prev_cnt + 1) AS growth
    FROM weekly this
    LEFT JOIN weekly prior ON prior.word = this.word AND prior.week_start + 7 = this.week_start
    WHERE this.week_start - 7 IN (SELECT week_start FROM weekly))
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, word)::INT AS rank,
       word, cnt, prev_cnt, growth
FROM compared WHERE cnt > prev_cnt QUALIFY rank <= 20
"""

SAVED_COUNT_DRIFT = f"""
WITH {WORDS_CTES}, {build_saved_counts_ctes("count_lines")},
earlier AS (SELECT word, sum(cnt)::BIGINT AS n FROM saved GROUP BY word HAVING n > 0),
later AS (SELECT word, count(*) AS n FROM tokens GROUP BY word),
counts AS (
    SELECT word, coalesce(earlier.n, 0) AS earlier_cnt, coalesce(later.n, 0) AS cnt
    FROM earlier FULL JOIN later USING (word)),
bins AS (
    SELECT floor(100 * ln(cnt / earlier_cnt) + 0.5) AS bin, sum(least(cnt, earlier_cnt)) AS weight
    FROM counts WHERE earlier_cnt > 0 AND cnt > 0 GROUP BY bin),
upper_half AS (
    SELECT bin FROM bins QUALIFY 2 * sum(weight) OVER (ORDER BY bin) >= sum(weight) OVER ()),
typical AS (SELECT exp(coalesce(min(bin), 0) / 100) AS growth FROM upper_half),
cells AS (
    SELECT *, unnest([earlier_cnt, cnt]) AS seen,
           unnest([1, growth]) * (earlier_cnt::DOUBLE + cnt) / (1 + growth) AS expected,
           unnest([1, -1]) * (growth * earlier_cnt - cnt) / (1 + growth) AS surplus
    FROM counts, typical WHERE cnt > 2 * growth * earlier_cnt OR 2 * cnt < growth * earlier_cnt)
-- Near its expected value, the logarithm of a count's ratio to it needs the series.
SELECT word, earlier_cnt, cnt, cnt > growth * earlier_cnt AS rising,
       2 * sum(seen * if(abs(excess) < 1e-5, excess - excess ** 2 / 2, ln(seen / expected)))
           AS keyness
FROM (SELECT *, surplus / expected AS excess FROM cells)
WHERE seen > 0 GROUP BY ALL HAVING keyness >= 10.83
"""
