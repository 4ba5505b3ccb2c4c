-- Taken-over add-ons that valid convert lists name, and who holds their guid today.
WITH RECURSIVE valid AS (
  SELECT * FROM id_lists
  WHERE command = 'convert'
    AND kind IN ('auto', 'id', 'guid', 'slug', 'user_id')
    AND columns IS NOT NULL AND len(columns) > 0
    AND len(list_distinct(columns)) = len(columns)
    AND len(list_filter(columns, lambda c: c NOT IN ('id', 'guid', 'slug', 'user_id'))) = 0
),
lines AS (SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> ''),
det AS (
  SELECT list_id,
         CASE WHEN g >= i AND g >= s THEN 'guid' WHEN i >= s THEN 'id' ELSE 'slug' END AS kind
  FROM (
    SELECT list_id,
           count(*) FILTER (WHERE kind = 'id') AS i,
           count(*) FILTER (WHERE kind = 'guid') AS g,
           count(*) FILTER (WHERE kind = 'slug') AS s
    FROM (SELECT list_id, CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind FROM lines) GROUP BY list_id
  )
),
kinds AS (
  SELECT v.list_id, v.columns, v.expand, v.webext,
         CASE WHEN v.kind = 'auto' THEN coalesce(d.kind, 'guid') ELSE v.kind END AS k
  FROM valid v LEFT JOIN det d USING (list_id)
),
kl AS (
  SELECT l.list_id, l.line, k.k, k.columns, k.expand, k.webext,
         CASE WHEN regexp_full_match(l.line, '[0-9]+') THEN TRY_CAST(l.line AS BIGINT) END AS n
  FROM lines l JOIN kinds k USING (list_id)
),
live AS (SELECT id, guid, slug FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
prim AS (SELECT addon_id, min(user_id) AS user_id FROM addons_users WHERE position = 0 GROUP BY addon_id),
wx AS (
  SELECT DISTINCT v.addon_id AS id FROM versions v
  WHERE v.id IN (SELECT version_id FROM files WHERE is_webextension = 1)
),
cl AS (SELECT * FROM kl WHERE NOT expand AND columns <> ['user_id']),
tomb AS (
  SELECT id, CASE WHEN regexp_full_match(substr(guid, 19), '[0-9]+') THEN TRY_CAST(substr(guid, 19) AS BIGINT) END AS next
  FROM addons WHERE starts_with(guid, 'guid-reused-by-pk-')
),
named AS (
  SELECT DISTINCT cl.list_id, cl.webext, a.id FROM cl JOIN addons a
    ON (cl.k = 'id' AND a.id = cl.n) OR (cl.k = 'guid' AND a.guid = cl.line) OR (cl.k = 'slug' AND a.slug = cl.line)
  WHERE a.id IN (SELECT id FROM tomb)
  UNION
  SELECT DISTINCT cl.list_id, cl.webext, u.addon_id FROM cl JOIN addons_users u ON cl.k = 'user_id' AND u.user_id = cl.n AND u.position = 0
  WHERE u.addon_id IN (SELECT id FROM tomb)
),
walk AS (
  SELECT id AS old_id, next AS at, 1 AS hops, [id] AS passed FROM tomb
  UNION ALL
  SELECT w.old_id, t.next, w.hops + 1, list_append(w.passed, t.id) FROM walk w JOIN tomb t ON t.id = w.at
  WHERE NOT list_contains(w.passed, t.id)
),
ends AS (SELECT w.old_id, w.hops, l.*, prim.user_id FROM walk w JOIN live l ON l.id = w.at LEFT JOIN prim ON prim.addon_id = l.id)
SELECT n.list_id, n.id AS old_id, e.hops, e.id, e.guid, e.slug, e.user_id
FROM named n LEFT JOIN ends e ON e.old_id = n.id AND (NOT n.webext OR e.id IN (SELECT id FROM wx))
