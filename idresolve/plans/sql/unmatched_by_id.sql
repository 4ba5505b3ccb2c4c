-- Distinct non-empty line values naming no live add-on's id (non-digits and overflow name nothing).
WITH vals AS (
  SELECT DISTINCT line,
         CASE WHEN regexp_full_match(line, '[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS n
  FROM id_lines WHERE line <> ''
)
SELECT line AS value FROM vals
WHERE n IS NULL
   OR n NOT IN (
     SELECT id FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
   )
