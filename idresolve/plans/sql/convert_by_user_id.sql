-- Live add-ons with a named position-0 author; user_id is the smallest named one.
WITH nums AS (
  SELECT DISTINCT TRY_CAST(line AS BIGINT) AS n FROM id_lines
  WHERE line <> '' AND regexp_full_match(line, '[0-9]+')
),
live AS (
  SELECT id, guid, slug FROM addons
  WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
)
SELECT a.id, a.guid, a.slug, min(au.user_id) AS user_id
FROM live a JOIN addons_users au ON au.addon_id = a.id AND au.position = 0
WHERE au.user_id IN (SELECT n FROM nums WHERE n IS NOT NULL)
GROUP BY a.id, a.guid, a.slug
