-- For each guid-named add-on: distinct live add-ons authored by any of its authors.
WITH seeds AS (SELECT DISTINCT id FROM addons WHERE guid IN (SELECT line FROM id_lines WHERE line <> '')),
links AS (
  SELECT DISTINCT addon_id, user_id FROM addons_users WHERE addon_id IN (SELECT id FROM addons)
),
live AS (SELECT id FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-'))
SELECT s.id,
       (SELECT count(DISTINCT l2.addon_id)
        FROM links l1 JOIN links l2 ON l2.user_id = l1.user_id
        WHERE l1.addon_id = s.id AND l2.addon_id IN (SELECT id FROM live)) AS reach
FROM seeds s
