-- The 100 live add-ons named by the most non-empty lines, ties to the smaller id.
WITH live AS (SELECT id, guid, slug FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
c AS (
  SELECT list_id, line_no, line, CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind
  FROM (SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> '')
),
m AS (
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'id' AND a.id = TRY_CAST(c.line AS BIGINT)
  UNION ALL
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'guid' AND a.guid = c.line
  UNION ALL
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'slug' AND a.slug = c.line
),
r AS (SELECT id, count(*) AS requests FROM m GROUP BY id)
SELECT a.id, a.guid, a.slug, r.requests,
       CAST(row_number() OVER (ORDER BY r.requests DESC, r.id) AS INTEGER) AS rank
FROM r JOIN addons a ON a.id = r.id
QUALIFY rank <= 100
