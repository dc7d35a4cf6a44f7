-- One row per plan column: position, name, type, non-NULL count and total rows.
WITH counts AS (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM promo_plan),
long AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE non_null),
cols AS (
  SELECT column_name, ordinal_position - 1 AS position,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'promo_plan')
SELECT CAST(cols.position AS INTEGER) AS position, cols.column_name, cols.data_type,
       long.non_null, (SELECT total_rows FROM counts) AS total_rows
FROM cols JOIN long USING (column_name)
ORDER BY position
