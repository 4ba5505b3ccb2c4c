-- Lists with settings no lookup accepts, with the reason.
SELECT list_id, reason FROM (
  SELECT list_id,
    CASE
      WHEN command = 'convert' THEN
        CASE
          WHEN kind IS NULL OR kind NOT IN ('auto', 'id', 'guid', 'slug', 'user_id') THEN 'bad_kind'
          WHEN columns IS NULL OR len(columns) = 0
            OR len(list_distinct(columns)) <> len(columns)
            OR len(list_filter(columns, lambda c: c NOT IN ('id', 'guid', 'slug', 'user_id'))) > 0 THEN 'bad_columns'
        END
      WHEN command = 'partition' THEN
        CASE
          WHEN columns IS NOT NULL AND (
            len(list_distinct(columns)) <> len(columns)
            OR len(list_filter(columns, lambda c: c NOT IN ('id', 'guid', 'slug'))) > 0) THEN 'bad_columns'
        END
      ELSE 'bad_command'
    END AS reason
  FROM id_lists
) WHERE reason IS NOT NULL
