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
)
SELECT Asset_ID, time,
        avg(CASE WHEN isfinite(capacity_bytes) THEN capacity_bytes END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS capacity_bytes_rolling_mean,
        stddev_samp(CASE WHEN isfinite(capacity_bytes) THEN capacity_bytes END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS capacity_bytes_rolling_std,
        capacity_bytes - lag(capacity_bytes) OVER (PARTITION BY Asset_ID ORDER BY time) AS capacity_bytes_diff,
        avg(CASE WHEN isfinite(smart_1_raw) THEN smart_1_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_1_raw_rolling_mean,
        stddev_samp(CASE WHEN isfinite(smart_1_raw) THEN smart_1_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_1_raw_rolling_std,
        smart_1_raw - lag(smart_1_raw) OVER (PARTITION BY Asset_ID ORDER BY time) AS smart_1_raw_diff,
        avg(CASE WHEN isfinite(smart_5_raw) THEN smart_5_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_5_raw_rolling_mean,
        stddev_samp(CASE WHEN isfinite(smart_5_raw) THEN smart_5_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_5_raw_rolling_std,
        smart_5_raw - lag(smart_5_raw) OVER (PARTITION BY Asset_ID ORDER BY time) AS smart_5_raw_diff,
        avg(CASE WHEN isfinite(smart_9_raw) THEN smart_9_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_9_raw_rolling_mean,
        stddev_samp(CASE WHEN isfinite(smart_9_raw) THEN smart_9_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_9_raw_rolling_std,
        smart_9_raw - lag(smart_9_raw) OVER (PARTITION BY Asset_ID ORDER BY time) AS smart_9_raw_diff,
        avg(CASE WHEN isfinite(smart_12_raw) THEN smart_12_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_12_raw_rolling_mean,
        stddev_samp(CASE WHEN isfinite(smart_12_raw) THEN smart_12_raw END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smart_12_raw_rolling_std,
        smart_12_raw - lag(smart_12_raw) OVER (PARTITION BY Asset_ID ORDER BY time) AS smart_12_raw_diff
FROM drive_panel
