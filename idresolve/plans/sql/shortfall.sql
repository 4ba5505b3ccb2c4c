-- Non-empty lines (one per list line) against the rows of the guid lookup.
WITH nb AS (SELECT count(*) AS n FROM (SELECT DISTINCT list_id, line_no FROM id_lines WHERE line <> '')),
r AS (
  SELECT count(*) AS n FROM addons
  WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')
    AND guid IN (SELECT line FROM id_lines WHERE line <> '')
)
SELECT nb.n AS nonblank, r.n AS "rows", greatest(nb.n - r.n, 0) AS shortfall FROM nb, r
