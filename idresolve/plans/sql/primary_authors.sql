-- Every add-on's smallest position-0 author and the number of distinct position-0 authors.
SELECT a.id, min(au.user_id) AS user_id, count(DISTINCT au.user_id) AS n_primary
FROM addons a LEFT JOIN addons_users au ON au.addon_id = a.id AND au.position = 0
GROUP BY a.id
