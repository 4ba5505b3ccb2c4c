-- Live add-ons whose guid equals a non-empty line, with the smallest position-0 author.
WITH vals AS (SELECT DISTINCT line FROM id_lines WHERE line <> ''),
live AS (
  SELECT id, guid, slug FROM addons
  WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
),
prim AS (
  SELECT addon_id, min(user_id) AS user_id FROM addons_users WHERE position = 0 GROUP BY addon_id
)
SELECT a.id, a.guid, a.slug, p.user_id
FROM live a LEFT JOIN prim p ON p.addon_id = a.id
WHERE a.guid IN (SELECT line FROM vals)
