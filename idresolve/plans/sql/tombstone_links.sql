-- Tombstoned add-ons, the add-on that took their guid, and whether it exists and is live.
WITH t AS (
  SELECT id,
         CASE WHEN regexp_full_match(substr(guid, 19), '[0-9]+') THEN TRY_CAST(substr(guid, 19) AS BIGINT) END AS target_id
  FROM addons WHERE starts_with(guid, 'guid-reused-by-pk-')
)
SELECT t.id, t.target_id,
       EXISTS (SELECT 1 FROM addons a WHERE a.id = t.target_id) AS target_exists,
       EXISTS (SELECT 1 FROM addons a WHERE a.id = t.target_id AND a.guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')) AS target_live
FROM t
