-- One row per list line whose text is not the empty string.
SELECT DISTINCT list_id, line_no, line FROM id_lines WHERE line <> ''
