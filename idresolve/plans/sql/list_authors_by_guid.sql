-- Every authorship row of the add-ons (any guid status) whose guid equals a non-empty line.
WITH named AS (
  SELECT id FROM addons WHERE guid IN (SELECT line FROM id_lines WHERE line <> '')
)
SELECT au.user_id FROM addons_users au JOIN named n ON n.id = au.addon_id
