-- guid values held by two or more add-ons, with their ids ascending.
SELECT guid, count(*) AS n, list_sort(list(id)) AS ids
FROM addons WHERE guid IS NOT NULL
GROUP BY guid HAVING count(*) >= 2
