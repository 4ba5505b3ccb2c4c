-- Authorship rows whose add-on does not exist; repeats kept.
SELECT au.addon_id, au.user_id, au.position FROM addons_users au
WHERE NOT EXISTS (SELECT 1 FROM addons a WHERE a.id = au.addon_id)
