-- Per month: live add-ons with a file, with a WebExtension file, with one in their newest version, and those that moved.
WITH f AS (
  SELECT v.addon_id AS id, v.id AS vid, v.created AS up, coalesce(f.is_webextension = 1, false) AS wx, greatest(f.created, v.created) AS t
  FROM files f JOIN versions v ON f.version_id = v.id
  JOIN addons a ON a.id = v.addon_id AND a.guid IS NOT NULL AND NOT starts_with(a.guid, 'guid-reused-by-pk-')
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH))::DATE AS month FROM f
),
by_version AS (
  SELECT m.month, f.id, f.vid, f.up, bool_or(f.wx) AS wx
  FROM months m JOIN f ON f.t < m.month + INTERVAL 1 MONTH GROUP BY ALL
),
by_addon AS (
  SELECT month, id, bool_or(wx) AS wx, arg_max(wx, (up, vid)) AS now FROM by_version GROUP BY month, id
),
moves AS (
  SELECT id, min(t) FILTER (WHERE wx) AS first_wx, min(t) FILTER (WHERE NOT wx) AS first_other FROM f GROUP BY id
)
SELECT m.month, count(b.id) AS published, count(b.id) FILTER (WHERE b.wx) AS webext, count(b.id) FILTER (WHERE b.now) AS current,
       (SELECT count(*) FROM moves WHERE first_other < first_wx AND date_trunc('month', first_wx)::DATE = m.month) AS moved
FROM months m LEFT JOIN by_addon b USING (month)
GROUP BY m.month
