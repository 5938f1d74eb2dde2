"""DuckDB reference queries for `cotally.queries.words`."""

from cotally.queries.inputs_sql import WORDS_CTES

TOKENIZE_LINES = f"WITH {WORDS_CTES} SELECT line_id, pos, word FROM tokens"

WORD_COUNT = f"WITH {WORDS_CTES} SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

FOLDED_WORD_COUNT = rf"""
SELECT lower(regexp_replace(word, '^\pP+|\pP+$', '', 'g')) AS term, sum(cnt)::BIGINT AS cnt,
       count(*) AS n_forms, first(word ORDER BY cnt DESC, word) AS top_form
FROM ({WORD_COUNT}) WHERE term != '' GROUP BY term
"""

WORD_RANK_COVERAGE = f"""
SELECT row_number() OVER by_count AS rank, word, cnt, sum(cnt) OVER by_count::BIGINT AS cum_cnt,
       cum_cnt / sum(cnt) OVER () AS coverage
FROM ({WORD_COUNT}) WINDOW by_count AS (ORDER BY cnt DESC, word)
"""

FILE_WORD_STATS = f"""
WITH {WORDS_CTES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (len(words) = 0) AS n_blank,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars, sum(len(words))::BIGINT AS n_words,
       len(list_distinct(flatten(list(words)))) AS n_distinct
FROM line_words GROUP BY file_name
"""

VOCABULARY_GROWTH = f"""
WITH {WORDS_CTES},
days AS (SELECT corpus, load_date, sum(len(words))::BIGINT AS n_words FROM line_words GROUP BY ALL),
debuts AS (SELECT corpus, word, min(load_date) AS debut FROM tokens GROUP BY ALL)
SELECT corpus, load_date, n_words, count(*) FILTER (debut = load_date) AS new_words,
       count(*) FILTER (debut <= load_date) AS vocabulary
FROM days LEFT JOIN debuts USING (corpus) GROUP BY corpus, load_date, n_words
"""

STRIP_STOP_WORDS = f"""
WITH {WORDS_CTES},
kept AS (
    SELECT line_id, string_agg(word, ' ' ORDER BY pos) AS joined, count(*) AS n
    FROM content GROUP BY line_id)
SELECT line_id, if(text IS NULL, NULL, coalesce(joined, '')) AS kept_text,
       coalesce(n, 0)::INT AS n_kept, (len(words) - n_kept)::INT AS n_dropped
FROM line_words LEFT JOIN kept USING (line_id)
"""

STOP_LIST_AUDIT = rf"""
WITH {WORDS_CTES},
entries AS (SELECT word, count(*) AS n_listed FROM stop_words WHERE word IS NOT NULL GROUP BY word)
SELECT word, n_listed, word != '' AND NOT regexp_matches(word, '[ \t\n\r\f]') AS matchable,
       count(file_name) AS n_removed, count(DISTINCT file_name) AS n_files
FROM entries LEFT JOIN tokens USING (word) GROUP BY word, n_listed
"""

STOP_WORD_CANDIDATES = f"""
WITH {WORDS_CTES}
SELECT word, count(DISTINCT file_name) AS n_files, count(*) AS cnt,
       n_files / (SELECT count(DISTINCT file_name) FROM tokens) AS file_share
FROM content GROUP BY word HAVING 2 * n_files >= (SELECT count(DISTINCT file_name) FROM tokens)
"""

WORD_COLLOCATIONS = f"""
WITH {WORDS_CTES},
phrases AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS cnt
    FROM content a JOIN content b ON a.line_id = b.line_id AND a.pos + 1 = b.pos GROUP BY ALL)
SELECT *, cnt * sum(cnt) OVER () / sum(cnt) OVER (PARTITION BY first_word)
          / sum(cnt) OVER (PARTITION BY second_word) AS lift
FROM phrases QUALIFY cnt >= 5
"""

WORD_COOCCURRENCE = f"""
WITH {WORDS_CTES},
reaching AS (SELECT line_id, word, pos + unnest([1, 2, 3, 4, 5]) AS pos FROM content)
SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS co
FROM reaching a JOIN content b USING (line_id, pos) WHERE a.word != b.word
GROUP BY ALL HAVING co >= 5
"""

WORD_CENTRALITY = f"""
WITH RECURSIVE {WORDS_CTES},
adjacent AS (
    SELECT corpus, word, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS other
    FROM content QUALIFY word != other),
links AS MATERIALIZED (FROM adjacent UNION SELECT corpus, other, word FROM adjacent),
degrees AS MATERIALIZED (SELECT corpus, word, count(*) AS n_links FROM links GROUP BY ALL),
steps AS (
    SELECT 0 AS step, corpus, word, 1::DOUBLE AS centrality FROM degrees
    UNION ALL
    SELECT step + 1, corpus, other, 0.15 + 0.85 * sum(centrality / n_links)
    FROM steps JOIN degrees USING (corpus, word) JOIN links USING (corpus, word)
    WHERE step < 10 GROUP BY step, corpus, other)
SELECT corpus, word, n_links, centrality FROM steps JOIN degrees USING (corpus, word)
WHERE step = 10
"""

_POSTINGS = """
postings AS (
    SELECT word, file_name, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_files,
           row_number() OVER (PARTITION BY word ORDER BY file_name) AS place
    FROM content GROUP BY word, file_name)
"""

INVERTED_INDEX = f"""
WITH {WORDS_CTES}, {_POSTINGS}
SELECT word, ((place + 999) // 1000)::INT AS block_no, n_files,
       list(struct_pack(file_name, cnt) ORDER BY place) AS postings
FROM postings GROUP BY ALL
"""

FILE_KEYWORDS = f"""
WITH {WORDS_CTES}, {_POSTINGS},
weighted AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT file_name) FROM content) / n_files) AS weight
    FROM postings)
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY round(weight, 9) DESC, word)::INT AS rank,
       word, cnt, n_files, weight
FROM weighted QUALIFY rank <= 5
"""

TOP_WORDS = f"""
WITH {WORDS_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, count(*) AS cnt, word
FROM content GROUP BY word QUALIFY rank <= 20
"""

SPELLING_SUGGESTIONS = f"""
WITH {WORDS_CTES}, counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
cuts AS (
    SELECT word, word[:i - 1] AS head, word[i] AS letter, word[i + 1:] AS tail
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS i FROM counts)),
edits AS (
    SELECT word, head || tail AS other FROM cuts
    UNION SELECT head || tail, word FROM cuts
    UNION SELECT word, head || tail[:1] || letter || tail[2:] FROM cuts
    UNION SELECT a.word, b.word FROM cuts a JOIN cuts b USING (head, tail))
SELECT a.word, a.cnt, first(other ORDER BY b.cnt DESC, other) AS suggestion,
       max(b.cnt) AS suggestion_cnt, count(*) AS n_corrections
FROM edits JOIN counts a USING (word) JOIN counts b ON b.word = other
WHERE b.cnt >= 10 * a.cnt GROUP BY a.word, a.cnt
"""

DOCUMENT_SEARCH_JOB = r"""
WITH postings AS (
    SELECT doc_id, word, count(*) AS f
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
    GROUP BY ALL),
terms AS (
    SELECT DISTINCT item_id AS search_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
    FROM benchmark),
lengths AS (SELECT doc_id, sum(f) AS d FROM postings GROUP BY doc_id),
spread AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
sizes AS (SELECT count(*) AS docs, avg(d) AS mean FROM lengths),
scores AS (
    SELECT search_id, doc_id, count(*)::INT AS n_matched,
           sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * d / mean))) AS score
    FROM terms JOIN postings USING (word) JOIN spread USING (word) JOIN lengths USING (doc_id),
         sizes
    GROUP BY ALL)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_id)::INT
           AS rank,
       doc_id, n_matched, score
FROM scores QUALIFY rank <= 10
"""
