-- Distinct non-empty line values equal to no live add-on's guid.
SELECT DISTINCT line AS value FROM id_lines
WHERE line <> ''
  AND line NOT IN (
    SELECT guid FROM addons
    WHERE guid IS NOT NULL AND guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
  )
