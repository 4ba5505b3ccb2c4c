-- Non-empty list lines as (kind, value).
SELECT CASE WHEN regexp_full_match(line, '[0-9]+') THEN 'id' WHEN regexp_full_match(line, '\{[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\}|[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid' ELSE 'slug' END AS kind, line AS value
FROM (SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> '')
