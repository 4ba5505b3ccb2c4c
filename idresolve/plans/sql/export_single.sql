-- Slugs of the guid lookup's rows as raw text, NULL as an empty line.
SELECT coalesce(slug, '') AS text FROM addons
WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-') AND guid IN (SELECT line FROM id_lines WHERE line <> '')
