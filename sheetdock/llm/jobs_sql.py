"""DuckDB reference queries for the deduplication and search jobs. Input ids must be unique."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REMOVE_REPEATED_WORDS_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
runs AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS n
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
windows AS (SELECT doc_id, i, count(*) OVER (PARTITION BY run) AS copies FROM runs WHERE n = 35),
removed AS (SELECT DISTINCT doc_id, unnest(range(i, i + 35)) AS i FROM windows WHERE copies > 1),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS text
    FROM places ANTI JOIN removed USING (doc_id, i)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

REMOVE_REPEATED_BYTES_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
bytes AS (
    SELECT doc_id, i, hex(data[i + 1 : i + 1]) AS byte, hex(data[i + 1 : i + 50]) AS run
    FROM (SELECT *, unnest(range(octet_length(data))) AS i FROM texts)
),
repeats AS (
    SELECT doc_id, i, byte, len(run) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS seen
    FROM bytes
),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS is_cut
    FROM repeats
),
totals AS (
    SELECT doc_id, count_if(is_cut) AS n_removed, count_if(is_cut AND NOT was_cut) AS n_spans,
           string_agg(byte, '' ORDER BY i) FILTER (NOT is_cut) AS kept
    FROM (SELECT *, lag(is_cut, 1, false) OVER (PARTITION BY doc_id ORDER BY i) AS was_cut
          FROM marked)
    GROUP BY doc_id
)
SELECT doc_id, octet_length(data) AS n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed,
       coalesce(n_spans, 0)::BIGINT AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE folded AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, words[i : i + 4] AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS i
          FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM folded) WHERE len(words) > 0)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes of_a ON of_a.doc_id = a JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * shared >= 85 * (of_a.n + of_b.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_TERMS_SQL = (
    f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),"
    r" '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)

BEST_MATCHING_DOCUMENTS_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
norms AS (SELECT doc_id, 10 + 90 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term,
           floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))) AS w
    FROM counts GROUP BY term
),
scores AS (
    SELECT item_id, doc_id,
           sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
    JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
