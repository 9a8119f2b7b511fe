"""Brute-force DuckDB reference SQL for validating the exact queries in `queries`."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
windows AS (
    SELECT doc_id, number AS first_line, max(number) OVER w AS last_line,
           list(content) OVER w AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
          FROM lines)
    WHERE content <> ''
    WINDOW w AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY len(contents) = 3),
later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, 1 AS removed
    FROM later),
rebuilt AS (
    SELECT doc_id, count(removed) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY 1)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(generate_series(1, greatest(len(words) - 4, 1)),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingle
    FROM words WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY 1, 2, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = own.doc_id) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE doc_id = own.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = own.doc_id) AS n_links
FROM documents own"""
