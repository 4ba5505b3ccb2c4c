-- Add-ons with two or more distinct position-0 authors.
SELECT a.id, list_sort(list(DISTINCT au.user_id)) AS users, min(au.user_id) AS chosen
FROM addons a JOIN addons_users au ON au.addon_id = a.id AND au.position = 0
GROUP BY a.id
HAVING count(DISTINCT au.user_id) >= 2
