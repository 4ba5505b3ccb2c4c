-- One wide row per add-on.
WITH wx AS (SELECT DISTINCT version_id FROM files WHERE is_webextension = 1),
v AS (
  SELECT versions.*, id IN (SELECT version_id FROM wx WHERE version_id IS NOT NULL) AS w,
         row_number() OVER (PARTITION BY addon_id ORDER BY created DESC, id DESC) AS r
  FROM versions
)
SELECT a.id, a.guid, a.slug,
       a.guid IS NOT NULL AND NOT starts_with(a.guid, 'guid-reused-by-pk-') AS live,
       (SELECT min(user_id) FROM addons_users u WHERE u.addon_id = a.id AND u.position = 0) AS user_id,
       coalesce((SELECT list_sort(list(DISTINCT user_id)) FROM addons_users u WHERE u.addon_id = a.id), []) AS authors,
       (SELECT count(*) FROM v WHERE v.addon_id = a.id) AS n_versions,
       a.id IN (SELECT addon_id FROM v WHERE w) AS webext,
       l.version AS latest_version, l.created AS latest_at, l.w AS latest_webext
FROM addons a LEFT JOIN v l ON l.addon_id = a.id AND l.r = 1
