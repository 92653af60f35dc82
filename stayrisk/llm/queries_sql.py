"""DuckDB equivalents of the jobs in ``queries`` that can be expressed in SQL."""

SITE_BOILERPLATE_SQL = r"""
WITH pages AS (
    SELECT doc_id, source, text, coalesce(
        nullif(lower(regexp_extract(source, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)', 1)), ''),
        source, '') AS host
    FROM documents
), lines AS (
    SELECT doc_id, host, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, host, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM pages))
), boilerplate AS (
    SELECT host, bare, true AS dropped
    FROM lines JOIN (SELECT host, count(*) AS n_pages FROM pages GROUP BY host) USING (host)
    WHERE bare <> ''
    GROUP BY host, bare, n_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / n_pages > 0.05
)
SELECT doc_id, source, count(line) AS n_lines, count(dropped) AS n_removed_lines,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') END AS text
FROM pages LEFT JOIN lines USING (doc_id, host) LEFT JOIN boilerplate USING (host, bare)
GROUP BY doc_id, source
"""
