-- File ids that occur in more than one row.
SELECT id, count(*) AS copies FROM files GROUP BY id HAVING count(*) > 1
