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
    SELECT Asset_ID, max(time) AS failure_date FROM drive_panel WHERE failure = 1 GROUP BY Asset_ID
),
days AS (
    SELECT p.Asset_ID, p.time, a.failure_date, CAST(a.failure_date - p.time AS BIGINT) AS days_to_failure
    FROM drive_panel p LEFT JOIN anchors a ON p.Asset_ID = a.Asset_ID
)
SELECT * FROM days
