-- Live add-ons authored by a named user, with the smallest named user among their authors.
WITH seed_users AS (
  SELECT DISTINCT TRY_CAST(line AS BIGINT) AS user_id FROM id_lines
  WHERE regexp_full_match(line, '[0-9]+')
),
reached AS (
  SELECT au.addon_id AS id, min(au.user_id) AS user_id
  FROM addons_users au JOIN seed_users su ON su.user_id = au.user_id
  GROUP BY au.addon_id
)
SELECT a.id, a.guid, a.slug, r.user_id
FROM addons a JOIN reached r ON r.id = a.id
WHERE a.guid IS NOT NULL AND NOT starts_with(a.guid, 'guid-reused-by-pk-')
