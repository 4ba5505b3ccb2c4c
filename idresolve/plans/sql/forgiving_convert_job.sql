-- Rows of every convert list when case, surrounding white space and the form of accents do not count.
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
folded AS (
  SELECT DISTINCT list_id, webext, k, f, CASE WHEN regexp_full_match(f, '[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS n
  FROM (SELECT *, nfc_normalize(replace(lower(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(8203))), 'ς', 'σ')) AS f FROM cl)
),
flive AS (SELECT *, nfc_normalize(replace(lower(trim(guid, ' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(8203))), 'ς', 'σ')) AS fguid, nfc_normalize(replace(lower(trim(slug, ' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(8203))), 'ς', 'σ')) AS fslug FROM live),
named AS (
  SELECT DISTINCT c.list_id, c.webext, a.id, p.user_id
  FROM folded c JOIN flive a ON (c.k = 'id' AND a.id = c.n) OR (c.k = 'guid' AND a.fguid = c.f) OR (c.k = 'slug' AND a.fslug = c.f)
  LEFT JOIN prim p ON p.addon_id = a.id
  UNION ALL
  SELECT c.list_id, any_value(c.webext), au.addon_id, min(au.user_id)
  FROM folded c JOIN addons_users au ON c.k = 'user_id' AND au.position = 0 AND au.user_id = c.n
  WHERE au.addon_id IN (SELECT id FROM live)
  GROUP BY c.list_id, au.addon_id
),
plain AS (
  SELECT DISTINCT c.list_id, c.webext, a.id, p.user_id
  FROM cl c JOIN live a ON (c.k = 'id' AND a.id = c.n) OR (c.k = 'guid' AND a.guid = c.line) OR (c.k = 'slug' AND a.slug = c.line)
  LEFT JOIN prim p ON p.addon_id = a.id
  UNION ALL
  SELECT c.list_id, any_value(c.webext), au.addon_id, min(au.user_id)
  FROM cl c JOIN addons_users au ON c.k = 'user_id' AND au.position = 0 AND au.user_id = c.n
  WHERE au.addon_id IN (SELECT id FROM live)
  GROUP BY c.list_id, au.addon_id
)
SELECT n.list_id, a.id, a.guid, a.slug, n.user_id, (n.list_id, a.id) IN (SELECT (list_id, id) FROM plain) AS exact
FROM named n JOIN live a ON a.id = n.id
WHERE NOT n.webext OR a.id IN (SELECT id FROM wx)
