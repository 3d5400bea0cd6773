"""DuckDB reference SQL for testing the exactly computed outputs of the corpus queries."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_SELECT_NUMBERED_WORDS = "SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS n"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        {_WORD_PATTERN}) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM ({_SELECT_NUMBERED_WORDS} FROM words) QUALIFY n <= greatest(total - 3, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
met AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM met JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

BASE_QUALITY_MEASUREMENTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
runs AS (
    SELECT doc_id, n, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM ({_SELECT_NUMBERED_WORDS} FROM texts) QUALIFY n <= total - 7),
twice AS (
    SELECT doc_id, n FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT n + step) AS repeats
    FROM twice, unnest(range(8)) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BASE_SECRET_COUNTS = """
WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *'
                                     || '["'']?([A-Za-z0-9+/_.=-]+)', 2) AS assigned,
           regexp_extract_all(whole, 'AKIA[A-Z0-9]+') AS keys,
           regexp_extract_all(whole, '[0-9a-f]+') AS digits
    FROM documents)
SELECT doc_id, len([m FOR m IN assigned IF length(m) >= 12]) AS n_assign,
       len([m FOR m IN keys IF length(m) >= 18]) AS n_access,
       len([m FOR m IN digits IF length(m) >= 16]) AS n_hex
FROM matches
"""
