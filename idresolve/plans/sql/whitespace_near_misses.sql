-- Lines naming no live add-on as stored that name one once surrounding white space is removed.
WITH live AS (SELECT id, guid, slug FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
c AS (
  SELECT list_id, line_no, line AS orig, line, CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind
  FROM (SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> '')
),
m AS (
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'id' AND a.id = TRY_CAST(c.line AS BIGINT)
  UNION ALL
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'guid' AND a.guid = c.line
  UNION ALL
  SELECT c.*, a.id FROM c JOIN live a ON c.kind = 'slug' AND a.slug = c.line
),
missed AS (SELECT list_id, line_no, orig FROM c WHERE (list_id, line_no) NOT IN (SELECT (list_id, line_no) FROM m)),
s0 AS (
  SELECT list_id, line_no, orig,
         regexp_replace(orig, '^[ \t\r\n\x{00A0}\x{200B}]+|[ \t\r\n\x{00A0}\x{200B}]+$', '', 'g') AS line
  FROM missed
),
s AS (SELECT list_id, line_no, orig, line, CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind FROM s0)
SELECT DISTINCT s.list_id, s.line_no, s.orig AS line, a.id
FROM s JOIN live a ON
  (s.kind = 'id' AND a.id = TRY_CAST(s.line AS BIGINT))
  OR (s.kind = 'guid' AND a.guid = s.line)
  OR (s.kind = 'slug' AND a.slug = s.line)
