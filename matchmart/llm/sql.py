"""Reference DuckDB SQL that computes the expected results of the deduplication queries in tests."""

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"

EXACT_DUPLICATES = f"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '{_SPACE}', ' ', 'g') plain FROM documents)
WINDOW equal AS (PARTITION BY plain)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(
        text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD}') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM worded)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

TEXTS_WITHOUT_REPEATED_WORDS = f"""
WITH words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{_WORD}') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
              AS is_later
    FROM windows
), covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
