-- Versions of missing add-ons and (distinct) files of missing versions.
SELECT 'versions' AS source, v.id, v.addon_id AS ref_id FROM versions v
WHERE NOT EXISTS (SELECT 1 FROM addons a WHERE a.id = v.addon_id)
UNION ALL
SELECT DISTINCT 'files', f.id, f.version_id FROM files f
WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.id = f.version_id)
