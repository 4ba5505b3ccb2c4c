-- Live add-ons with an author shared with a seed named by guid (tombstones seed too); one hop.
WITH seeds AS (SELECT id FROM addons WHERE guid IN (SELECT line FROM id_lines WHERE line <> '')),
seed_users AS (
  SELECT DISTINCT au.user_id FROM addons_users au JOIN seeds s ON s.id = au.addon_id
),
reached AS (
  SELECT au.addon_id AS id, min(au.user_id) AS user_id
  FROM addons_users au JOIN seed_users su ON su.user_id = au.user_id
  GROUP BY au.addon_id
)
SELECT a.id, a.guid, a.slug, r.user_id
FROM addons a JOIN reached r ON r.id = a.id
WHERE a.guid IS NOT NULL AND NOT starts_with(a.guid, 'guid-reused-by-pk-')
