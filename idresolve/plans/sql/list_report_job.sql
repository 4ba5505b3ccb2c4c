-- One status row per submitted list: validity, kind used, input lines, result rows, shortfall, misses.
WITH valid AS (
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
named AS (
  SELECT DISTINCT cl.list_id, cl.webext, a.id, p.user_id
  FROM cl JOIN live a ON (cl.k = 'id' AND a.id = cl.n) OR (cl.k = 'guid' AND a.guid = cl.line) OR (cl.k = 'slug' AND a.slug = cl.line)
  LEFT JOIN prim p ON p.addon_id = a.id
  UNION ALL
  SELECT cl.list_id, any_value(cl.webext), au.addon_id, min(au.user_id)
  FROM cl JOIN addons_users au ON cl.k = 'user_id' AND au.position = 0 AND au.user_id = cl.n
  WHERE au.addon_id IN (SELECT id FROM live)
  GROUP BY cl.list_id, au.addon_id
),
al AS (SELECT * FROM kl WHERE NOT expand AND columns = ['user_id']),
a_named AS (
  SELECT DISTINCT al.list_id, a.id FROM al JOIN addons a
    ON (al.k = 'id' AND a.id = al.n) OR (al.k = 'guid' AND a.guid = al.line) OR (al.k = 'slug' AND a.slug = al.line)
),
a_users AS (SELECT DISTINCT list_id, n AS user_id FROM al WHERE k = 'user_id' AND n IS NOT NULL),
el AS (SELECT * FROM kl WHERE expand),
seeds AS (
  SELECT DISTINCT el.list_id, a.id FROM el JOIN addons a
    ON (el.k = 'id' AND a.id = el.n) OR (el.k = 'guid' AND a.guid = el.line) OR (el.k = 'slug' AND a.slug = el.line)
),
su AS (
  SELECT DISTINCT s.list_id, au.user_id FROM seeds s JOIN addons_users au ON au.addon_id = s.id
  UNION
  SELECT DISTINCT list_id, n FROM el WHERE k = 'user_id' AND n IS NOT NULL
),
reached AS (
  SELECT su.list_id, au.addon_id AS id, min(au.user_id) AS user_id
  FROM su JOIN addons_users au ON au.user_id = su.user_id
  GROUP BY su.list_id, au.addon_id
),
conv_rows AS (
SELECT n.list_id, a.id, a.guid, a.slug, n.user_id
FROM named n JOIN live a ON a.id = n.id
WHERE NOT n.webext OR a.id IN (SELECT id FROM wx)
),
auth_rows AS (
SELECT n.list_id, au.user_id FROM a_named n JOIN addons_users au ON au.addon_id = n.id
UNION ALL
SELECT u.list_id, au.user_id FROM a_users u JOIN addons_users au ON au.user_id = u.user_id
),
exp_rows AS (
SELECT r.list_id, a.id, a.guid, a.slug, r.user_id
FROM reached r JOIN live a ON a.id = r.id JOIN kinds k ON k.list_id = r.list_id
WHERE NOT k.webext OR a.id IN (SELECT id FROM wx)
),
pl AS (
  SELECT list_id, columns FROM id_lists
  WHERE command = 'partition'
    AND (columns IS NULL OR len(list_filter(columns, lambda c: c NOT IN ('id', 'guid', 'slug'))) = 0)
),
part_rows AS (
  SELECT l.list_id FROM lines l JOIN pl USING (list_id)
  WHERE pl.columns IS NULL OR list_contains(pl.columns, CASE WHEN regexp_full_match(l.line, '[0-9]+') THEN 'id' WHEN regexp_full_match(l.line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END)
),
counts AS (
  SELECT list_id, count(*) AS n FROM (
    SELECT list_id FROM conv_rows UNION ALL SELECT list_id FROM auth_rows
    UNION ALL SELECT list_id FROM exp_rows UNION ALL SELECT list_id FROM part_rows
  ) GROUP BY list_id
),
conv_lists AS (SELECT list_id FROM kinds WHERE NOT expand AND columns <> ['user_id']),
hits AS (
  SELECT DISTINCT cl.list_id, cl.line
  FROM cl JOIN conv_rows r ON r.list_id = cl.list_id
  JOIN addons a ON a.id = r.id
  WHERE (cl.k = 'id' AND a.id = cl.n) OR (cl.k = 'guid' AND a.guid = cl.line) OR (cl.k = 'slug' AND a.slug = cl.line)
     OR (cl.k = 'user_id' AND EXISTS (
          SELECT 1 FROM addons_users au WHERE au.addon_id = r.id AND au.position = 0 AND au.user_id = cl.n))
),
misses AS (
  SELECT list_id, count(*) AS n FROM (
    SELECT DISTINCT list_id, line FROM cl
    EXCEPT
    SELECT list_id, line FROM hits
  ) GROUP BY list_id
),
nb AS (SELECT list_id, count(*) AS n FROM lines GROUP BY list_id),
ok AS (
  SELECT list_id FROM kinds
  UNION ALL
  SELECT list_id FROM pl
)
SELECT l.list_id,
       CASE WHEN ok.list_id IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status,
       k.k AS kind_used,
       coalesce(nb.n, 0) AS nonblank,
       CASE WHEN ok.list_id IS NOT NULL THEN coalesce(c.n, 0) ELSE 0 END AS result_rows,
       CASE WHEN k.list_id IS NOT NULL THEN greatest(coalesce(nb.n, 0) - coalesce(c.n, 0), 0) END AS shortfall,
       CASE WHEN cv.list_id IS NOT NULL THEN coalesce(m.n, 0) END AS unmatched
FROM id_lists l
LEFT JOIN ok USING (list_id)
LEFT JOIN kinds k USING (list_id)
LEFT JOIN nb USING (list_id)
LEFT JOIN counts c USING (list_id)
LEFT JOIN conv_lists cv USING (list_id)
LEFT JOIN misses m USING (list_id)
