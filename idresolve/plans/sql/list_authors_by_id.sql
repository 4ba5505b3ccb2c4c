-- Every authorship row of the add-ons (any guid status) whose id a line of ASCII digits names.
WITH named AS (
  SELECT id FROM addons WHERE id IN (
    SELECT TRY_CAST(line AS BIGINT) FROM id_lines WHERE regexp_full_match(line, '[0-9]+')
  )
)
SELECT au.user_id FROM addons_users au JOIN named n ON n.id = au.addon_id
