-- Why each value that gives its list no row was missed, and the smallest add-on meant.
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
every AS (SELECT *, CASE WHEN guid IS NULL THEN 2 WHEN starts_with(guid, 'guid-reused-by-pk-') THEN 1 ELSE 0 END AS state FROM addons),
vals AS (SELECT DISTINCT list_id, webext, k, line, n, nfc_normalize(replace(lower(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(8203))), 'ς', 'σ')) AS f FROM cl),
index AS (
  SELECT 'id' AS kind, id::VARCHAR AS key, id, state FROM every
  UNION ALL SELECT 'guid', guid, id, state FROM every
  UNION ALL SELECT 'slug', slug, id, state FROM every
  UNION ALL SELECT CASE WHEN position = 0 THEN 'user_id' ELSE 'co' END, user_id::VARCHAR, addon_id, state FROM addons_users JOIN every ON id = addon_id
),
met AS (
  SELECT v.list_id, v.line, v.webext, v.k, i.kind, i.id, i.state
  FROM vals v JOIN index i ON i.key = CASE WHEN i.kind IN ('guid', 'slug') THEN v.line ELSE v.n::VARCHAR END
),
hit AS (SELECT DISTINCT list_id, line FROM met WHERE kind = k AND state = 0 AND (NOT webext OR id IN (SELECT id FROM wx))),
alike AS (
  SELECT v.list_id, v.line, a.id FROM vals v JOIN flive a ON (v.k = 'guid' AND a.fguid = v.f) OR (v.k = 'slug' AND a.fslug = v.f)
  UNION ALL
  SELECT v.list_id, v.line, i.id FROM vals v JOIN index i
  ON i.kind = v.k AND v.k IN ('id', 'user_id') AND i.state = 0 AND regexp_full_match(v.f, '[0-9]+') AND i.key = TRY_CAST(v.f AS BIGINT)::VARCHAR
),
reasons AS (
  SELECT list_id, line, CASE WHEN kind = k THEN state WHEN kind = 'co' AND k = 'user_id' AND state = 0 THEN 3 WHEN kind <> 'co' AND state = 0 THEN 4 END AS r, id FROM met
  UNION ALL SELECT list_id, line, 5, id FROM alike
  UNION ALL SELECT list_id, line, 6, NULL FROM vals
)
SELECT list_id, line AS value, ['webextension', 'taken_over', 'no_guid', 'co_author', 'other_kind', 'spelling', 'unknown'][min(r) + 1] AS reason,
       arg_min(id, r * 1000000000000 + coalesce(id, 0)) AS id
FROM reasons WHERE r IS NOT NULL AND (list_id, line) NOT IN (SELECT (list_id, line) FROM hit)
GROUP BY list_id, line
