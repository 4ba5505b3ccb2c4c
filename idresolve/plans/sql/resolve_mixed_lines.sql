-- Each non-empty line resolved by its own kind to the live add-ons it names.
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
prim AS (SELECT addon_id, min(user_id) AS user_id FROM addons_users WHERE position = 0 GROUP BY addon_id)
SELECT m.list_id, m.line_no, m.kind, a.id, a.guid, a.slug, p.user_id
FROM m JOIN live a ON a.id = m.id LEFT JOIN prim p ON p.addon_id = a.id
