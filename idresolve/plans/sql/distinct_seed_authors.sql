-- Distinct authors, any position, of the add-ons whose guid equals a line.
SELECT DISTINCT au.user_id
FROM addons_users au JOIN addons a ON a.id = au.addon_id
WHERE a.guid IN (SELECT line FROM id_lines WHERE line <> '')
