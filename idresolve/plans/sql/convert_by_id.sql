-- Live add-ons whose id a line of ASCII digits names, with the smallest position-0 author.
WITH nums AS (
  SELECT DISTINCT TRY_CAST(line AS BIGINT) AS n FROM id_lines
  WHERE line <> '' AND regexp_full_match(line, '[0-9]+')
),
live AS (
  SELECT id, guid, slug FROM addons
  WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
),
prim AS (
  SELECT addon_id, min(user_id) AS user_id FROM addons_users WHERE position = 0 GROUP BY addon_id
)
SELECT a.id, a.guid, a.slug, p.user_id
FROM live a LEFT JOIN prim p ON p.addon_id = a.id
WHERE a.id IN (SELECT n FROM nums WHERE n IS NOT NULL)
