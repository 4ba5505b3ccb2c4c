-- Guid and slug lines equal to no live value of their kind, but equal to one after lower-casing both.
WITH live AS (SELECT id, guid, slug FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
c AS (
  SELECT list_id, line_no, line, CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind
  FROM (SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> '')
),
missed AS (
  SELECT * FROM c
  WHERE (kind = 'guid' AND line NOT IN (SELECT guid FROM live))
     OR (kind = 'slug' AND line NOT IN (SELECT slug FROM live WHERE slug IS NOT NULL))
)
SELECT DISTINCT m.list_id, m.line_no, m.line, a.id
FROM missed m JOIN live a
  ON (m.kind = 'guid' AND lower(a.guid) = lower(m.line))
  OR (m.kind = 'slug' AND lower(a.slug) = lower(m.line))
