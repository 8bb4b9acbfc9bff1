WITH drive_panel AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT serial_number AS Asset_ID, date AS time, model, capacity_bytes, failure,
            smart_1_raw, smart_5_raw, smart_9_raw, smart_12_raw, smart_187_raw, smart_188_raw, smart_194_raw, smart_197_raw, smart_198_raw, smart_199_raw, smart_241_raw, smart_255_raw, split,
            row_number() OVER (PARTITION BY serial_number, date ORDER BY
            model DESC NULLS LAST,
            capacity_bytes DESC NULLS LAST,
            failure DESC NULLS LAST,
            CASE WHEN isnan(smart_1_raw) THEN NULL ELSE smart_1_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_5_raw) THEN NULL ELSE smart_5_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_9_raw) THEN NULL ELSE smart_9_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_12_raw) THEN NULL ELSE smart_12_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_187_raw) THEN NULL ELSE smart_187_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_188_raw) THEN NULL ELSE smart_188_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_194_raw) THEN NULL ELSE smart_194_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_197_raw) THEN NULL ELSE smart_197_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_198_raw) THEN NULL ELSE smart_198_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_199_raw) THEN NULL ELSE smart_199_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_241_raw) THEN NULL ELSE smart_241_raw END DESC NULLS LAST,
            CASE WHEN isnan(smart_255_raw) THEN NULL ELSE smart_255_raw END DESC NULLS LAST,
            split DESC NULLS LAST) AS pick
        FROM drive_days)
    WHERE pick = 1
),
anchors AS (
    SELECT Asset_ID, max(time) AS failure_date FROM drive_panel WHERE split = 'train' AND failure = 1 GROUP BY Asset_ID
),
days AS (
    SELECT p.*, CAST(a.failure_date - p.time AS INTEGER) AS days_to_failure
    FROM drive_panel p JOIN anchors a ON p.Asset_ID = a.Asset_ID
    WHERE p.split = 'train'
),
horizon AS (
SELECT Asset_ID AS serial_number, time AS date, model, capacity_bytes,
    smart_1_raw, smart_5_raw, smart_9_raw, smart_12_raw, smart_187_raw, smart_188_raw, smart_194_raw, smart_197_raw, smart_198_raw, smart_199_raw, smart_241_raw, smart_255_raw,
    days_to_failure,
    CASE WHEN days_to_failure <= 10 THEN 2 WHEN days_to_failure <= 20 THEN 1 ELSE 0 END AS label
FROM days
WHERE days_to_failure BETWEEN 0 AND 60
),
num_values AS (
    SELECT 'capacity_bytes' AS column_name, CAST(capacity_bytes AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_1_raw' AS column_name, CAST(smart_1_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_5_raw' AS column_name, CAST(smart_5_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_9_raw' AS column_name, CAST(smart_9_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_12_raw' AS column_name, CAST(smart_12_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_187_raw' AS column_name, CAST(smart_187_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_188_raw' AS column_name, CAST(smart_188_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_194_raw' AS column_name, CAST(smart_194_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_197_raw' AS column_name, CAST(smart_197_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_198_raw' AS column_name, CAST(smart_198_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_199_raw' AS column_name, CAST(smart_199_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_241_raw' AS column_name, CAST(smart_241_raw AS DOUBLE) AS v FROM horizon
    UNION ALL
    SELECT 'smart_255_raw' AS column_name, CAST(smart_255_raw AS DOUBLE) AS v FROM horizon
),
medians AS (
    SELECT column_name, median(v) AS median, CAST(NULL AS VARCHAR) AS mode
    FROM num_values GROUP BY column_name HAVING count(v) > 0
),
model_mode AS (
    SELECT 'model' AS column_name, CAST(NULL AS DOUBLE) AS median, model AS mode FROM (
        SELECT model, count(*) AS c FROM horizon WHERE model IS NOT NULL GROUP BY model
        ORDER BY c DESC, model LIMIT 1)
)
SELECT * FROM medians UNION ALL SELECT * FROM model_mode
