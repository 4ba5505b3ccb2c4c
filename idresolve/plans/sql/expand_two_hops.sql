-- Live add-ons within two shared-author steps of the guid-named add-ons, with the smallest distance.
WITH links AS (
  SELECT DISTINCT au.addon_id, au.user_id FROM addons_users au
  WHERE au.addon_id IN (SELECT id FROM addons)
),
h0 AS (SELECT DISTINCT id FROM addons WHERE guid IN (SELECT line FROM id_lines WHERE line <> '')),
h1 AS (
  SELECT DISTINCT l2.addon_id AS id
  FROM h0 JOIN links l1 ON l1.addon_id = h0.id JOIN links l2 ON l2.user_id = l1.user_id
),
h2 AS (
  SELECT DISTINCT l2.addon_id AS id
  FROM h1 JOIN links l1 ON l1.addon_id = h1.id JOIN links l2 ON l2.user_id = l1.user_id
),
hops AS (
  SELECT id, min(h) AS hops FROM (
    SELECT id, 0 AS h FROM h0 UNION ALL SELECT id, 1 FROM h1 UNION ALL SELECT id, 2 FROM h2
  ) GROUP BY id
)
SELECT h.id, CAST(h.hops AS INTEGER) AS hops FROM hops h JOIN addons a ON a.id = h.id WHERE a.guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
