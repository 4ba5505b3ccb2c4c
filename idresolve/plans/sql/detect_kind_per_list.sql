-- Per list present in the lines: the commonest kind; ties go guid, id, slug; none gives guid.
WITH u AS (SELECT DISTINCT list_id, line_no, line FROM id_lines),
c AS (SELECT list_id, CASE WHEN line = '' THEN NULL ELSE CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END END AS kind FROM u),
n AS (
  SELECT list_id,
         count(*) FILTER (WHERE kind = 'id') AS i,
         count(*) FILTER (WHERE kind = 'guid') AS g,
         count(*) FILTER (WHERE kind = 'slug') AS s
  FROM c GROUP BY list_id
)
SELECT list_id, CASE WHEN g >= i AND g >= s THEN 'guid' WHEN i >= s THEN 'id' ELSE 'slug' END AS kind FROM n
