-- The guid lookup as a header and comma-joined lines with commas escaped.
WITH live AS (SELECT id, guid, slug FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
prim AS (SELECT addon_id, min(user_id) AS user_id FROM addons_users WHERE position = 0 GROUP BY addon_id),
r AS (
  SELECT a.id, a.guid, a.slug, p.user_id FROM live a LEFT JOIN prim p ON p.addon_id = a.id
  WHERE a.guid IN (SELECT line FROM id_lines WHERE line <> '')
)
SELECT true AS is_header, 'id,guid,slug,user_id' AS text WHERE EXISTS (SELECT 1 FROM r)
UNION ALL
SELECT false,
       replace(coalesce(CAST(id AS VARCHAR), ''), ',', '\,') || ',' ||
       replace(coalesce(guid, ''), ',', '\,') || ',' ||
       replace(coalesce(slug, ''), ',', '\,') || ',' ||
       replace(coalesce(CAST(user_id AS VARCHAR), ''), ',', '\,')
FROM r
