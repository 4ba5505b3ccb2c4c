-- Pairs of distinct users authoring a common existing add-on, with the number of such add-ons.
WITH l AS (
  SELECT DISTINCT addon_id, user_id FROM addons_users WHERE addon_id IN (SELECT id FROM addons)
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared
FROM l a JOIN l b ON a.addon_id = b.addon_id AND a.user_id < b.user_id
GROUP BY 1, 2
