WITH columns AS (
    SELECT CASE column_name WHEN 'serial_number' THEN 'Asset_ID' WHEN 'date' THEN 'time' ELSE column_name END AS column_name,
        ordinal_position, data_type
    FROM information_schema.columns WHERE table_name = 'drive_days'
),
candidates AS (
    SELECT column_name, row_number() OVER (ORDER BY ordinal_position) AS rank
    FROM columns
    WHERE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
      AND column_name NOT IN ('Asset_ID', 'time', 'failure', 'failure_date', 'days_to_failure')
)
SELECT CAST(rank AS INTEGER) AS rank, column_name FROM candidates WHERE rank <= 5
