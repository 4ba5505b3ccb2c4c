-- Live add-ons whose guid is shared with another live add-on.
WITH live AS (SELECT id, guid FROM addons WHERE guid IS NOT NULL AND NOT starts_with(guid, 'guid-reused-by-pk-')),
n AS (SELECT guid, count(*) AS n_ids FROM live GROUP BY guid HAVING count(*) >= 2)
SELECT l.id, l.guid, n.n_ids FROM live l JOIN n USING (guid)
