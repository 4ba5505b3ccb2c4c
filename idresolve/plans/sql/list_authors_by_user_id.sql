-- Every authorship row of a named user, whether or not its add-on exists.
SELECT au.user_id FROM addons_users au
WHERE au.user_id IN (
  SELECT TRY_CAST(line AS BIGINT) FROM id_lines WHERE regexp_full_match(line, '[0-9]+')
)
