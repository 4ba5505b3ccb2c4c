-- Live add-ons with no position-0 author, and their number of distinct authors.
SELECT a.id, (SELECT count(DISTINCT au.user_id) FROM addons_users au WHERE au.addon_id = a.id) AS n_authors
FROM addons a
WHERE a.guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
  AND NOT EXISTS (SELECT 1 FROM addons_users au WHERE au.addon_id = a.id AND au.position = 0)
