WITH pages AS (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS host_pages,
           string_split(text, chr(10)) AS lines
    FROM documents
), placed AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT page, source, host_pages, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS place FROM pages)
), judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, trimmed) AS on_pages,
           trimmed <> '' AND on_pages > 1 AND on_pages / host_pages > 0.02 AS dropped
    FROM placed
)
SELECT p.doc_id, p.source,
       IF(p.text IS NULL, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS text,
       count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
FROM pages p LEFT JOIN judged USING (page)
GROUP BY page, p.doc_id, p.source, p.text
