-- Per UTC day of arrival: lines, non-empty lines, and non-empty lines naming a live add-on by their own kind.
WITH live AS (SELECT id, guid, slug FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
c AS (
  SELECT list_id, line_no, line, loaded_at, CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind
  FROM (SELECT DISTINCT list_id, line_no, line, loaded_at FROM id_lines)
),
m AS (
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'id' AND a.id = TRY_CAST(c.line AS BIGINT)
  UNION ALL
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'guid' AND a.guid = c.line
  UNION ALL
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'slug' AND a.slug = c.line
),
hit AS (SELECT DISTINCT list_id, line_no FROM m WHERE line <> '')
SELECT CAST(timezone('UTC', c.loaded_at) AS DATE) AS day,
       count(*) AS lines,
       count(*) FILTER (WHERE c.line <> '') AS nonblank,
       count(h.list_id) AS matched
FROM c LEFT JOIN hit h USING (list_id, line_no)
GROUP BY 1
