-- slug values held by two or more add-ons, with their ids ascending.
SELECT slug, count(*) AS n, list_sort(list(id)) AS ids
FROM addons WHERE slug IS NOT NULL
GROUP BY slug HAVING count(*) >= 2
