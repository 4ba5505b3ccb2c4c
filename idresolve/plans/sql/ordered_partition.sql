-- Classified lines numbered by kind (id, guid, slug), then list, then line.
WITH c AS (
  SELECT list_id, line_no, line AS value, CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind
  FROM (SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> '')
)
SELECT list_id, line_no, value, kind,
       row_number() OVER (ORDER BY CASE kind WHEN 'id' THEN 0 WHEN 'guid' THEN 1 ELSE 2 END, list_id, line_no) AS pos
FROM c
