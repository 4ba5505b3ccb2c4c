-- Per list with lines: lines, lines over an hour late, and the largest delay in whole seconds.
WITH u AS (SELECT DISTINCT list_id, line_no, loaded_at FROM id_lines)
SELECT u.list_id, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(u.loaded_at) - epoch_us(l.submitted_at) > 3600000000) AS late,
       CAST(trunc(max(epoch_us(u.loaded_at) - epoch_us(l.submitted_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM u JOIN id_lists l USING (list_id)
GROUP BY u.list_id
