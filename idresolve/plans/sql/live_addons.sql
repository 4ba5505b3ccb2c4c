-- Live add-ons with the smallest position-0 author.
SELECT a.id, a.guid, a.slug,
       (SELECT min(au.user_id) FROM addons_users au WHERE au.addon_id = a.id AND au.position = 0) AS user_id
FROM addons a
WHERE a.guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
