-- Per list present in the lines: non-empty lines of each kind.
WITH u AS (SELECT DISTINCT list_id, line_no, line FROM id_lines),
c AS (SELECT list_id, CASE WHEN line = '' THEN NULL ELSE CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END END AS kind FROM u)
SELECT list_id,
       count(*) FILTER (WHERE kind = 'id') AS n_id,
       count(*) FILTER (WHERE kind = 'guid') AS n_guid,
       count(*) FILTER (WHERE kind = 'slug') AS n_slug
FROM c GROUP BY list_id
