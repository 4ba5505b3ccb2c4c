-- Per author of an existing add-on: add-ons, live ones, live ones where primary, live WebExtension ones.
WITH l AS (
  SELECT au.user_id, au.addon_id, max(CASE WHEN au.position = 0 THEN 1 ELSE 0 END) AS is_primary
  FROM addons_users au WHERE au.addon_id IN (SELECT id FROM addons)
  GROUP BY au.user_id, au.addon_id
),
wx AS (
  SELECT DISTINCT v.addon_id FROM versions v
  WHERE v.id IN (SELECT version_id FROM files WHERE is_webextension = 1)
),
f AS (
  SELECT l.*, (a.guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')) AS live, l.addon_id IN (SELECT addon_id FROM wx) AS wx
  FROM l JOIN addons a ON a.id = l.addon_id
)
SELECT user_id, count(*) AS n_addons,
       count(*) FILTER (WHERE live) AS n_live,
       count(*) FILTER (WHERE live AND is_primary = 1) AS n_primary,
       count(*) FILTER (WHERE live AND wx) AS n_webext
FROM f GROUP BY user_id
