-- Lines of id and user_id lists that name no id, with the reason.
WITH l AS (
  SELECT DISTINCT list_id, line_no, line FROM id_lines
  WHERE line <> '' AND list_id IN (SELECT list_id FROM id_lists WHERE kind IN ('id', 'user_id'))
)
SELECT list_id, line_no, line,
       CASE WHEN NOT regexp_full_match(line, '[0-9]+') THEN 'not_digits' ELSE 'overflow' END AS reason
FROM l
WHERE NOT regexp_full_match(line, '[0-9]+') OR TRY_CAST(line AS BIGINT) IS NULL
