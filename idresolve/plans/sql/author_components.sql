-- Authored add-ons with the smallest add-on id of their shared-author cluster and the cluster's size.
WITH RECURSIVE
links AS (SELECT DISTINCT addon_id, user_id FROM addons_users WHERE addon_id IN (SELECT id FROM addons)),
comp(id, label) USING KEY (id) AS (
  SELECT DISTINCT addon_id, addon_id FROM links
  UNION
  SELECT l2.addon_id, min(c.label)
  FROM comp c JOIN links l1 ON l1.addon_id = c.id JOIN links l2 ON l2.user_id = l1.user_id
  JOIN recurring.comp r ON r.id = l2.addon_id
  WHERE c.label < r.label
  GROUP BY l2.addon_id
)
SELECT id, label AS component, count(*) OVER (PARTITION BY label) AS size FROM comp
