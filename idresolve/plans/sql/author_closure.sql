-- Live add-ons reachable from the guid-named add-ons through chains of shared authors, with the fewest steps.
WITH RECURSIVE
links AS (SELECT DISTINCT addon_id, user_id FROM addons_users WHERE addon_id IN (SELECT id FROM addons)),
seeds AS (SELECT DISTINCT id FROM addons WHERE guid IN (SELECT line FROM id_lines WHERE line <> '')),
walk(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM seeds
  UNION
  SELECT l2.addon_id, min(w.hops) + 1
  FROM walk w JOIN links l1 ON l1.addon_id = w.id JOIN links l2 ON l2.user_id = l1.user_id
  WHERE l2.addon_id NOT IN (SELECT id FROM recurring.walk)
  GROUP BY l2.addon_id
)
SELECT w.id, CAST(w.hops AS INTEGER) AS hops FROM walk w JOIN addons a ON a.id = w.id
WHERE a.guid IS NOT NULL AND NOT starts_with(a.guid, 'guid-reused-by-pk-')
