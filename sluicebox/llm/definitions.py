"""Reference queries over ``documents`` for results expressible in SQL. Tests run them on DuckDB."""

#: Reference SQL for the columns of `queries.document_quality`, up to the pass/fail result.
TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT
        doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT
        doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS content
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (
        SELECT doc_id, unnest(range(place - 7, place + 1)) AS covered
        FROM (
            FROM windows WHERE place >= 7 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
        )
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

#: Reference SQL for the pattern match counts of `queries.document_secrets`.
PATTERN_COUNTS_SQL = r"""
SELECT
    doc_id,
    len([
        value FOR value IN regexp_extract_all(
            whole, '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 2, 'i'
        ) IF length(value) >= 12
    ]) AS n_assign,
    len([m FOR m IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(m) >= 18]) AS n_access,
    len([m FOR m IN regexp_extract_all(whole, '[0-9a-f]+') IF length(m) >= 16]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""
