-- Detect the commonest kind over all non-empty lines, then convert every value with it.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind FROM (SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> '')
),
n AS (
  SELECT count(*) FILTER (WHERE kind = 'id') AS i,
         count(*) FILTER (WHERE kind = 'guid') AS g,
         count(*) FILTER (WHERE kind = 'slug') AS s
  FROM c
),
k AS (SELECT CASE WHEN g >= i AND g >= s THEN 'guid' WHEN i >= s THEN 'id' ELSE 'slug' END AS kind FROM n),
vals AS (SELECT DISTINCT line FROM id_lines WHERE line <> ''),
live AS (SELECT id, guid, slug FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
prim AS (SELECT addon_id, min(user_id) AS user_id FROM addons_users WHERE position = 0 GROUP BY addon_id)
SELECT a.id, a.guid, a.slug, p.user_id, k.kind
FROM live a CROSS JOIN k LEFT JOIN prim p ON p.addon_id = a.id
WHERE (k.kind = 'id' AND a.id IN (SELECT TRY_CAST(line AS BIGINT) FROM vals WHERE regexp_full_match(line, '[0-9]+')))
   OR (k.kind = 'guid' AND a.guid IN (SELECT line FROM vals))
   OR (k.kind = 'slug' AND a.slug IN (SELECT line FROM vals))
