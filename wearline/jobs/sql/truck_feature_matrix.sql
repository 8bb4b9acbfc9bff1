WITH truck_rows AS (
    SELECT vehicle_id AS Asset_ID, time_step AS time,
        CASE WHEN isnan(sensor_171_0) THEN NULL ELSE sensor_171_0 END AS sensor_171_0,
        CASE WHEN isnan(sensor_666_0) THEN NULL ELSE sensor_666_0 END AS sensor_666_0,
        CASE WHEN isnan(sensor_427_0) THEN NULL ELSE sensor_427_0 END AS sensor_427_0,
        CASE WHEN isnan(sensor_837_0) THEN NULL ELSE sensor_837_0 END AS sensor_837_0,
        CASE WHEN isnan(sensor_212_0) THEN NULL ELSE sensor_212_0 END AS sensor_212_0,
        CASE WHEN isnan(sensor_318_0) THEN NULL ELSE sensor_318_0 END AS sensor_318_0,
        CASE WHEN isnan(sensor_380_0) THEN NULL ELSE sensor_380_0 END AS sensor_380_0,
        CASE WHEN isnan(sensor_512_0) THEN NULL ELSE sensor_512_0 END AS sensor_512_0,
        CASE WHEN isnan(sensor_601_0) THEN NULL ELSE sensor_601_0 END AS sensor_601_0,
        CASE WHEN isnan(sensor_745_0) THEN NULL ELSE sensor_745_0 END AS sensor_745_0,
        CASE WHEN isnan(sensor_167_0) THEN NULL ELSE sensor_167_0 END AS sensor_167_0,
        CASE WHEN isnan(sensor_167_1) THEN NULL ELSE sensor_167_1 END AS sensor_167_1,
        CASE WHEN isnan(sensor_167_2) THEN NULL ELSE sensor_167_2 END AS sensor_167_2,
        CASE WHEN isnan(sensor_167_3) THEN NULL ELSE sensor_167_3 END AS sensor_167_3,
        CASE WHEN isnan(sensor_167_4) THEN NULL ELSE sensor_167_4 END AS sensor_167_4,
        CASE WHEN isnan(sensor_167_5) THEN NULL ELSE sensor_167_5 END AS sensor_167_5,
        CASE WHEN isnan(sensor_167_6) THEN NULL ELSE sensor_167_6 END AS sensor_167_6,
        CASE WHEN isnan(sensor_167_7) THEN NULL ELSE sensor_167_7 END AS sensor_167_7,
        CASE WHEN isnan(sensor_167_8) THEN NULL ELSE sensor_167_8 END AS sensor_167_8,
        CASE WHEN isnan(sensor_167_9) THEN NULL ELSE sensor_167_9 END AS sensor_167_9,
        split
    FROM truck_readouts
),
truck_panel AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY Asset_ID, time ORDER BY
            sensor_171_0 DESC NULLS LAST,
            sensor_666_0 DESC NULLS LAST,
            sensor_427_0 DESC NULLS LAST,
            sensor_837_0 DESC NULLS LAST,
            sensor_212_0 DESC NULLS LAST,
            sensor_318_0 DESC NULLS LAST,
            sensor_380_0 DESC NULLS LAST,
            sensor_512_0 DESC NULLS LAST,
            sensor_601_0 DESC NULLS LAST,
            sensor_745_0 DESC NULLS LAST,
            sensor_167_0 DESC NULLS LAST,
            sensor_167_1 DESC NULLS LAST,
            sensor_167_2 DESC NULLS LAST,
            sensor_167_3 DESC NULLS LAST,
            sensor_167_4 DESC NULLS LAST,
            sensor_167_5 DESC NULLS LAST,
            sensor_167_6 DESC NULLS LAST,
            sensor_167_7 DESC NULLS LAST,
            sensor_167_8 DESC NULLS LAST,
            sensor_167_9 DESC NULLS LAST,
            split DESC NULLS LAST) AS pick
        FROM truck_rows)
    WHERE pick = 1
),
features AS (
    SELECT *,
        avg(CASE WHEN isfinite(sensor_171_0) THEN sensor_171_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_171_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_171_0) THEN sensor_171_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_171_0_rolling_std,
        sensor_171_0 - lag(sensor_171_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_171_0_diff,
        avg(CASE WHEN isfinite(sensor_666_0) THEN sensor_666_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_666_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_666_0) THEN sensor_666_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_666_0_rolling_std,
        sensor_666_0 - lag(sensor_666_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_666_0_diff,
        avg(CASE WHEN isfinite(sensor_427_0) THEN sensor_427_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_427_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_427_0) THEN sensor_427_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_427_0_rolling_std,
        sensor_427_0 - lag(sensor_427_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_427_0_diff,
        avg(CASE WHEN isfinite(sensor_837_0) THEN sensor_837_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_837_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_837_0) THEN sensor_837_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_837_0_rolling_std,
        sensor_837_0 - lag(sensor_837_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_837_0_diff,
        avg(CASE WHEN isfinite(sensor_167_0) THEN sensor_167_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_167_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_167_0) THEN sensor_167_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_167_0_rolling_std,
        sensor_167_0 - lag(sensor_167_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_167_0_diff,
        CASE WHEN coalesce(sensor_167_0, 0) + coalesce(sensor_167_1, 0) + coalesce(sensor_167_2, 0) + coalesce(sensor_167_3, 0) + coalesce(sensor_167_4, 0) + coalesce(sensor_167_5, 0) + coalesce(sensor_167_6, 0) + coalesce(sensor_167_7, 0) + coalesce(sensor_167_8, 0) + coalesce(sensor_167_9, 0) > 0
             THEN (1 * coalesce(sensor_167_1, 0) + 2 * coalesce(sensor_167_2, 0) + 3 * coalesce(sensor_167_3, 0) + 4 * coalesce(sensor_167_4, 0) + 5 * coalesce(sensor_167_5, 0) + 6 * coalesce(sensor_167_6, 0) + 7 * coalesce(sensor_167_7, 0) + 8 * coalesce(sensor_167_8, 0) + 9 * coalesce(sensor_167_9, 0)) / (coalesce(sensor_167_0, 0) + coalesce(sensor_167_1, 0) + coalesce(sensor_167_2, 0) + coalesce(sensor_167_3, 0) + coalesce(sensor_167_4, 0) + coalesce(sensor_167_5, 0) + coalesce(sensor_167_6, 0) + coalesce(sensor_167_7, 0) + coalesce(sensor_167_8, 0) + coalesce(sensor_167_9, 0)) END AS sensor_167_hist_com,
        row_number() OVER (PARTITION BY Asset_ID ORDER BY time DESC) AS latest
    FROM truck_panel WHERE split = 'train'
),
specs AS (SELECT DISTINCT vehicle_id, spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7 FROM truck_specs),
tte AS (SELECT DISTINCT vehicle_id, length_of_study_time_step, in_study_repair FROM truck_tte),
joined AS (
    SELECT f.*, s.spec_0, s.spec_1, s.spec_2, s.spec_3, s.spec_4, s.spec_5, s.spec_6, s.spec_7,
        t.length_of_study_time_step, t.in_study_repair,
        CASE WHEN t.in_study_repair = 1 AND t.length_of_study_time_step IS NOT NULL
             THEN greatest(t.length_of_study_time_step - f.time, 0) END AS rul
    FROM features f
    JOIN specs s ON f.Asset_ID = s.vehicle_id
    JOIN tte t ON f.Asset_ID = t.vehicle_id
    WHERE f.latest = 1
),
training AS (
SELECT Asset_ID, time, sensor_171_0, sensor_666_0, sensor_427_0, sensor_837_0, sensor_212_0, sensor_318_0, sensor_380_0, sensor_512_0, sensor_601_0, sensor_745_0, sensor_167_0, sensor_167_1, sensor_167_2, sensor_167_3, sensor_167_4, sensor_167_5, sensor_167_6, sensor_167_7, sensor_167_8, sensor_167_9, sensor_171_0_rolling_mean, sensor_171_0_rolling_std, sensor_171_0_diff, sensor_666_0_rolling_mean, sensor_666_0_rolling_std, sensor_666_0_diff, sensor_427_0_rolling_mean, sensor_427_0_rolling_std, sensor_427_0_diff, sensor_837_0_rolling_mean, sensor_837_0_rolling_std, sensor_837_0_diff, sensor_167_0_rolling_mean, sensor_167_0_rolling_std, sensor_167_0_diff, sensor_167_hist_com, spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7, length_of_study_time_step, in_study_repair, rul,
    CASE WHEN rul IS NULL OR NOT isfinite(rul) THEN 0 WHEN rul <= 6 THEN 4 WHEN rul <= 12 THEN 3
         WHEN rul <= 24 THEN 2 WHEN rul <= 48 THEN 1 ELSE 0 END AS label
FROM joined
),
medians AS (
    SELECT (SELECT median(sensor_171_0) FROM training) AS sensor_171_0,
    (SELECT median(sensor_666_0) FROM training) AS sensor_666_0,
    (SELECT median(sensor_427_0) FROM training) AS sensor_427_0,
    (SELECT median(sensor_837_0) FROM training) AS sensor_837_0,
    (SELECT median(sensor_212_0) FROM training) AS sensor_212_0,
    (SELECT median(sensor_318_0) FROM training) AS sensor_318_0,
    (SELECT median(sensor_380_0) FROM training) AS sensor_380_0,
    (SELECT median(sensor_512_0) FROM training) AS sensor_512_0,
    (SELECT median(sensor_601_0) FROM training) AS sensor_601_0,
    (SELECT median(sensor_745_0) FROM training) AS sensor_745_0,
    (SELECT median(sensor_167_0) FROM training) AS sensor_167_0,
    (SELECT median(sensor_167_1) FROM training) AS sensor_167_1,
    (SELECT median(sensor_167_2) FROM training) AS sensor_167_2,
    (SELECT median(sensor_167_3) FROM training) AS sensor_167_3,
    (SELECT median(sensor_167_4) FROM training) AS sensor_167_4,
    (SELECT median(sensor_167_5) FROM training) AS sensor_167_5,
    (SELECT median(sensor_167_6) FROM training) AS sensor_167_6,
    (SELECT median(sensor_167_7) FROM training) AS sensor_167_7,
    (SELECT median(sensor_167_8) FROM training) AS sensor_167_8,
    (SELECT median(sensor_167_9) FROM training) AS sensor_167_9,
    (SELECT median(sensor_171_0_rolling_mean) FROM training) AS sensor_171_0_rolling_mean,
    (SELECT median(sensor_171_0_rolling_std) FROM training) AS sensor_171_0_rolling_std,
    (SELECT median(sensor_171_0_diff) FROM training) AS sensor_171_0_diff,
    (SELECT median(sensor_666_0_rolling_mean) FROM training) AS sensor_666_0_rolling_mean,
    (SELECT median(sensor_666_0_rolling_std) FROM training) AS sensor_666_0_rolling_std,
    (SELECT median(sensor_666_0_diff) FROM training) AS sensor_666_0_diff,
    (SELECT median(sensor_427_0_rolling_mean) FROM training) AS sensor_427_0_rolling_mean,
    (SELECT median(sensor_427_0_rolling_std) FROM training) AS sensor_427_0_rolling_std,
    (SELECT median(sensor_427_0_diff) FROM training) AS sensor_427_0_diff,
    (SELECT median(sensor_837_0_rolling_mean) FROM training) AS sensor_837_0_rolling_mean,
    (SELECT median(sensor_837_0_rolling_std) FROM training) AS sensor_837_0_rolling_std,
    (SELECT median(sensor_837_0_diff) FROM training) AS sensor_837_0_diff,
    (SELECT median(sensor_167_0_rolling_mean) FROM training) AS sensor_167_0_rolling_mean,
    (SELECT median(sensor_167_0_rolling_std) FROM training) AS sensor_167_0_rolling_std,
    (SELECT median(sensor_167_0_diff) FROM training) AS sensor_167_0_diff,
    (SELECT median(sensor_167_hist_com) FROM training) AS sensor_167_hist_com
),
filled AS (
    SELECT coalesce(t.sensor_171_0, m.sensor_171_0) AS sensor_171_0,
        coalesce(t.sensor_666_0, m.sensor_666_0) AS sensor_666_0,
        coalesce(t.sensor_427_0, m.sensor_427_0) AS sensor_427_0,
        coalesce(t.sensor_837_0, m.sensor_837_0) AS sensor_837_0,
        coalesce(t.sensor_212_0, m.sensor_212_0) AS sensor_212_0,
        coalesce(t.sensor_318_0, m.sensor_318_0) AS sensor_318_0,
        coalesce(t.sensor_380_0, m.sensor_380_0) AS sensor_380_0,
        coalesce(t.sensor_512_0, m.sensor_512_0) AS sensor_512_0,
        coalesce(t.sensor_601_0, m.sensor_601_0) AS sensor_601_0,
        coalesce(t.sensor_745_0, m.sensor_745_0) AS sensor_745_0,
        coalesce(t.sensor_167_0, m.sensor_167_0) AS sensor_167_0,
        coalesce(t.sensor_167_1, m.sensor_167_1) AS sensor_167_1,
        coalesce(t.sensor_167_2, m.sensor_167_2) AS sensor_167_2,
        coalesce(t.sensor_167_3, m.sensor_167_3) AS sensor_167_3,
        coalesce(t.sensor_167_4, m.sensor_167_4) AS sensor_167_4,
        coalesce(t.sensor_167_5, m.sensor_167_5) AS sensor_167_5,
        coalesce(t.sensor_167_6, m.sensor_167_6) AS sensor_167_6,
        coalesce(t.sensor_167_7, m.sensor_167_7) AS sensor_167_7,
        coalesce(t.sensor_167_8, m.sensor_167_8) AS sensor_167_8,
        coalesce(t.sensor_167_9, m.sensor_167_9) AS sensor_167_9,
        coalesce(t.sensor_171_0_rolling_mean, m.sensor_171_0_rolling_mean) AS sensor_171_0_rolling_mean,
        coalesce(t.sensor_171_0_rolling_std, m.sensor_171_0_rolling_std) AS sensor_171_0_rolling_std,
        coalesce(t.sensor_171_0_diff, m.sensor_171_0_diff) AS sensor_171_0_diff,
        coalesce(t.sensor_666_0_rolling_mean, m.sensor_666_0_rolling_mean) AS sensor_666_0_rolling_mean,
        coalesce(t.sensor_666_0_rolling_std, m.sensor_666_0_rolling_std) AS sensor_666_0_rolling_std,
        coalesce(t.sensor_666_0_diff, m.sensor_666_0_diff) AS sensor_666_0_diff,
        coalesce(t.sensor_427_0_rolling_mean, m.sensor_427_0_rolling_mean) AS sensor_427_0_rolling_mean,
        coalesce(t.sensor_427_0_rolling_std, m.sensor_427_0_rolling_std) AS sensor_427_0_rolling_std,
        coalesce(t.sensor_427_0_diff, m.sensor_427_0_diff) AS sensor_427_0_diff,
        coalesce(t.sensor_837_0_rolling_mean, m.sensor_837_0_rolling_mean) AS sensor_837_0_rolling_mean,
        coalesce(t.sensor_837_0_rolling_std, m.sensor_837_0_rolling_std) AS sensor_837_0_rolling_std,
        coalesce(t.sensor_837_0_diff, m.sensor_837_0_diff) AS sensor_837_0_diff,
        coalesce(t.sensor_167_0_rolling_mean, m.sensor_167_0_rolling_mean) AS sensor_167_0_rolling_mean,
        coalesce(t.sensor_167_0_rolling_std, m.sensor_167_0_rolling_std) AS sensor_167_0_rolling_std,
        coalesce(t.sensor_167_0_diff, m.sensor_167_0_diff) AS sensor_167_0_diff,
        coalesce(t.sensor_167_hist_com, m.sensor_167_hist_com) AS sensor_167_hist_com
    FROM training t CROSS JOIN medians m
),
filled_values AS (
    SELECT 'sensor_171_0' AS column_name, sensor_171_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_666_0' AS column_name, sensor_666_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_427_0' AS column_name, sensor_427_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_837_0' AS column_name, sensor_837_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_212_0' AS column_name, sensor_212_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_318_0' AS column_name, sensor_318_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_380_0' AS column_name, sensor_380_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_512_0' AS column_name, sensor_512_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_601_0' AS column_name, sensor_601_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_745_0' AS column_name, sensor_745_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_0' AS column_name, sensor_167_0 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_1' AS column_name, sensor_167_1 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_2' AS column_name, sensor_167_2 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_3' AS column_name, sensor_167_3 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_4' AS column_name, sensor_167_4 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_5' AS column_name, sensor_167_5 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_6' AS column_name, sensor_167_6 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_7' AS column_name, sensor_167_7 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_8' AS column_name, sensor_167_8 AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_9' AS column_name, sensor_167_9 AS v FROM filled
    UNION ALL
    SELECT 'sensor_171_0_rolling_mean' AS column_name, sensor_171_0_rolling_mean AS v FROM filled
    UNION ALL
    SELECT 'sensor_171_0_rolling_std' AS column_name, sensor_171_0_rolling_std AS v FROM filled
    UNION ALL
    SELECT 'sensor_171_0_diff' AS column_name, sensor_171_0_diff AS v FROM filled
    UNION ALL
    SELECT 'sensor_666_0_rolling_mean' AS column_name, sensor_666_0_rolling_mean AS v FROM filled
    UNION ALL
    SELECT 'sensor_666_0_rolling_std' AS column_name, sensor_666_0_rolling_std AS v FROM filled
    UNION ALL
    SELECT 'sensor_666_0_diff' AS column_name, sensor_666_0_diff AS v FROM filled
    UNION ALL
    SELECT 'sensor_427_0_rolling_mean' AS column_name, sensor_427_0_rolling_mean AS v FROM filled
    UNION ALL
    SELECT 'sensor_427_0_rolling_std' AS column_name, sensor_427_0_rolling_std AS v FROM filled
    UNION ALL
    SELECT 'sensor_427_0_diff' AS column_name, sensor_427_0_diff AS v FROM filled
    UNION ALL
    SELECT 'sensor_837_0_rolling_mean' AS column_name, sensor_837_0_rolling_mean AS v FROM filled
    UNION ALL
    SELECT 'sensor_837_0_rolling_std' AS column_name, sensor_837_0_rolling_std AS v FROM filled
    UNION ALL
    SELECT 'sensor_837_0_diff' AS column_name, sensor_837_0_diff AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_0_rolling_mean' AS column_name, sensor_167_0_rolling_mean AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_0_rolling_std' AS column_name, sensor_167_0_rolling_std AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_0_diff' AS column_name, sensor_167_0_diff AS v FROM filled
    UNION ALL
    SELECT 'sensor_167_hist_com' AS column_name, sensor_167_hist_com AS v FROM filled
),
stats AS (
    SELECT column_name, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75
    FROM filled_values GROUP BY column_name HAVING count(v) > 0
),
scaling AS (
SELECT column_name, median, q25, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM stats
),
score_rows AS (
    SELECT vehicle_id AS Asset_ID, time_step AS time,
        CASE WHEN isnan(sensor_171_0) THEN NULL ELSE sensor_171_0 END AS sensor_171_0,
        CASE WHEN isnan(sensor_666_0) THEN NULL ELSE sensor_666_0 END AS sensor_666_0,
        CASE WHEN isnan(sensor_427_0) THEN NULL ELSE sensor_427_0 END AS sensor_427_0,
        CASE WHEN isnan(sensor_837_0) THEN NULL ELSE sensor_837_0 END AS sensor_837_0,
        CASE WHEN isnan(sensor_212_0) THEN NULL ELSE sensor_212_0 END AS sensor_212_0,
        CASE WHEN isnan(sensor_318_0) THEN NULL ELSE sensor_318_0 END AS sensor_318_0,
        CASE WHEN isnan(sensor_380_0) THEN NULL ELSE sensor_380_0 END AS sensor_380_0,
        CASE WHEN isnan(sensor_512_0) THEN NULL ELSE sensor_512_0 END AS sensor_512_0,
        CASE WHEN isnan(sensor_601_0) THEN NULL ELSE sensor_601_0 END AS sensor_601_0,
        CASE WHEN isnan(sensor_745_0) THEN NULL ELSE sensor_745_0 END AS sensor_745_0,
        CASE WHEN isnan(sensor_167_0) THEN NULL ELSE sensor_167_0 END AS sensor_167_0,
        CASE WHEN isnan(sensor_167_1) THEN NULL ELSE sensor_167_1 END AS sensor_167_1,
        CASE WHEN isnan(sensor_167_2) THEN NULL ELSE sensor_167_2 END AS sensor_167_2,
        CASE WHEN isnan(sensor_167_3) THEN NULL ELSE sensor_167_3 END AS sensor_167_3,
        CASE WHEN isnan(sensor_167_4) THEN NULL ELSE sensor_167_4 END AS sensor_167_4,
        CASE WHEN isnan(sensor_167_5) THEN NULL ELSE sensor_167_5 END AS sensor_167_5,
        CASE WHEN isnan(sensor_167_6) THEN NULL ELSE sensor_167_6 END AS sensor_167_6,
        CASE WHEN isnan(sensor_167_7) THEN NULL ELSE sensor_167_7 END AS sensor_167_7,
        CASE WHEN isnan(sensor_167_8) THEN NULL ELSE sensor_167_8 END AS sensor_167_8,
        CASE WHEN isnan(sensor_167_9) THEN NULL ELSE sensor_167_9 END AS sensor_167_9,
        split
    FROM truck_readouts
),
score_panel AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY Asset_ID, time ORDER BY
            sensor_171_0 DESC NULLS LAST,
            sensor_666_0 DESC NULLS LAST,
            sensor_427_0 DESC NULLS LAST,
            sensor_837_0 DESC NULLS LAST,
            sensor_212_0 DESC NULLS LAST,
            sensor_318_0 DESC NULLS LAST,
            sensor_380_0 DESC NULLS LAST,
            sensor_512_0 DESC NULLS LAST,
            sensor_601_0 DESC NULLS LAST,
            sensor_745_0 DESC NULLS LAST,
            sensor_167_0 DESC NULLS LAST,
            sensor_167_1 DESC NULLS LAST,
            sensor_167_2 DESC NULLS LAST,
            sensor_167_3 DESC NULLS LAST,
            sensor_167_4 DESC NULLS LAST,
            sensor_167_5 DESC NULLS LAST,
            sensor_167_6 DESC NULLS LAST,
            sensor_167_7 DESC NULLS LAST,
            sensor_167_8 DESC NULLS LAST,
            sensor_167_9 DESC NULLS LAST,
            split DESC NULLS LAST) AS pick
        FROM score_rows)
    WHERE pick = 1
),
score_features AS (
    SELECT *,
        avg(CASE WHEN isfinite(sensor_171_0) THEN sensor_171_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_171_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_171_0) THEN sensor_171_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_171_0_rolling_std,
        sensor_171_0 - lag(sensor_171_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_171_0_diff,
        avg(CASE WHEN isfinite(sensor_666_0) THEN sensor_666_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_666_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_666_0) THEN sensor_666_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_666_0_rolling_std,
        sensor_666_0 - lag(sensor_666_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_666_0_diff,
        avg(CASE WHEN isfinite(sensor_427_0) THEN sensor_427_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_427_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_427_0) THEN sensor_427_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_427_0_rolling_std,
        sensor_427_0 - lag(sensor_427_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_427_0_diff,
        avg(CASE WHEN isfinite(sensor_837_0) THEN sensor_837_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_837_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_837_0) THEN sensor_837_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_837_0_rolling_std,
        sensor_837_0 - lag(sensor_837_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_837_0_diff,
        avg(CASE WHEN isfinite(sensor_167_0) THEN sensor_167_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_167_0_rolling_mean,
        stddev_samp(CASE WHEN isfinite(sensor_167_0) THEN sensor_167_0 END) OVER (PARTITION BY Asset_ID ORDER BY time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_167_0_rolling_std,
        sensor_167_0 - lag(sensor_167_0) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_167_0_diff,
        CASE WHEN coalesce(sensor_167_0, 0) + coalesce(sensor_167_1, 0) + coalesce(sensor_167_2, 0) + coalesce(sensor_167_3, 0) + coalesce(sensor_167_4, 0) + coalesce(sensor_167_5, 0) + coalesce(sensor_167_6, 0) + coalesce(sensor_167_7, 0) + coalesce(sensor_167_8, 0) + coalesce(sensor_167_9, 0) > 0
             THEN (1 * coalesce(sensor_167_1, 0) + 2 * coalesce(sensor_167_2, 0) + 3 * coalesce(sensor_167_3, 0) + 4 * coalesce(sensor_167_4, 0) + 5 * coalesce(sensor_167_5, 0) + 6 * coalesce(sensor_167_6, 0) + 7 * coalesce(sensor_167_7, 0) + 8 * coalesce(sensor_167_8, 0) + 9 * coalesce(sensor_167_9, 0)) / (coalesce(sensor_167_0, 0) + coalesce(sensor_167_1, 0) + coalesce(sensor_167_2, 0) + coalesce(sensor_167_3, 0) + coalesce(sensor_167_4, 0) + coalesce(sensor_167_5, 0) + coalesce(sensor_167_6, 0) + coalesce(sensor_167_7, 0) + coalesce(sensor_167_8, 0) + coalesce(sensor_167_9, 0)) END AS sensor_167_hist_com,
        row_number() OVER (PARTITION BY Asset_ID ORDER BY time DESC) AS latest
    FROM score_panel WHERE split IN ('validation', 'test')
),
score_specs AS (SELECT DISTINCT vehicle_id, spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7 FROM truck_specs),
score_labels AS (SELECT DISTINCT vehicle_id, class_label FROM truck_labels),
score_joined AS (
    SELECT f.*, s.spec_0, s.spec_1, s.spec_2, s.spec_3, s.spec_4, s.spec_5, s.spec_6, s.spec_7, b.class_label
    FROM score_features f JOIN score_specs s ON f.Asset_ID = s.vehicle_id
    LEFT JOIN score_labels b ON f.Asset_ID = b.vehicle_id
    WHERE f.latest = 1 AND (f.split = 'test' OR b.vehicle_id IS NOT NULL)
),
scoring AS (
SELECT split, Asset_ID, time, sensor_171_0, sensor_666_0, sensor_427_0, sensor_837_0, sensor_212_0, sensor_318_0, sensor_380_0, sensor_512_0, sensor_601_0, sensor_745_0, sensor_167_0, sensor_167_1, sensor_167_2, sensor_167_3, sensor_167_4, sensor_167_5, sensor_167_6, sensor_167_7, sensor_167_8, sensor_167_9, sensor_171_0_rolling_mean, sensor_171_0_rolling_std, sensor_171_0_diff, sensor_666_0_rolling_mean, sensor_666_0_rolling_std, sensor_666_0_diff, sensor_427_0_rolling_mean, sensor_427_0_rolling_std, sensor_427_0_diff, sensor_837_0_rolling_mean, sensor_837_0_rolling_std, sensor_837_0_diff, sensor_167_0_rolling_mean, sensor_167_0_rolling_std, sensor_167_0_diff, sensor_167_hist_com, spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7,
    CASE WHEN split = 'validation' THEN class_label END AS label
FROM score_joined
),
spec_values AS (
    SELECT 'spec_0' AS column_name, spec_0 AS value FROM training
    UNION ALL
    SELECT 'spec_1' AS column_name, spec_1 AS value FROM training
    UNION ALL
    SELECT 'spec_2' AS column_name, spec_2 AS value FROM training
    UNION ALL
    SELECT 'spec_3' AS column_name, spec_3 AS value FROM training
    UNION ALL
    SELECT 'spec_4' AS column_name, spec_4 AS value FROM training
    UNION ALL
    SELECT 'spec_5' AS column_name, spec_5 AS value FROM training
    UNION ALL
    SELECT 'spec_6' AS column_name, spec_6 AS value FROM training
    UNION ALL
    SELECT 'spec_7' AS column_name, spec_7 AS value FROM training
),
modes AS (
    SELECT column_name, value AS mode FROM (
        SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS pick
        FROM spec_values WHERE value IS NOT NULL GROUP BY column_name, value)
    WHERE pick = 1
),
categories AS (
    SELECT DISTINCT v.column_name, coalesce(v.value, m.mode) AS category
    FROM spec_values v LEFT JOIN modes m ON v.column_name = m.column_name
    WHERE coalesce(v.value, m.mode) IS NOT NULL
),
vocabulary AS (
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS position, category
FROM categories
),
scaled_raw AS (
SELECT s.Asset_ID, s.split, s.label,
    s.spec_0 AS raw_spec_0, s.spec_1 AS raw_spec_1, s.spec_2 AS raw_spec_2, s.spec_3 AS raw_spec_3, s.spec_4 AS raw_spec_4, s.spec_5 AS raw_spec_5, s.spec_6 AS raw_spec_6, s.spec_7 AS raw_spec_7,
    (coalesce(s.sensor_171_0, (SELECT median FROM scaling WHERE column_name = 'sensor_171_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_171_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_171_0') AS sensor_171_0,
    (coalesce(s.sensor_666_0, (SELECT median FROM scaling WHERE column_name = 'sensor_666_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_666_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_666_0') AS sensor_666_0,
    (coalesce(s.sensor_427_0, (SELECT median FROM scaling WHERE column_name = 'sensor_427_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_427_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_427_0') AS sensor_427_0,
    (coalesce(s.sensor_837_0, (SELECT median FROM scaling WHERE column_name = 'sensor_837_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_837_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_837_0') AS sensor_837_0,
    (coalesce(s.sensor_212_0, (SELECT median FROM scaling WHERE column_name = 'sensor_212_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_212_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_212_0') AS sensor_212_0,
    (coalesce(s.sensor_318_0, (SELECT median FROM scaling WHERE column_name = 'sensor_318_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_318_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_318_0') AS sensor_318_0,
    (coalesce(s.sensor_380_0, (SELECT median FROM scaling WHERE column_name = 'sensor_380_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_380_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_380_0') AS sensor_380_0,
    (coalesce(s.sensor_512_0, (SELECT median FROM scaling WHERE column_name = 'sensor_512_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_512_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_512_0') AS sensor_512_0,
    (coalesce(s.sensor_601_0, (SELECT median FROM scaling WHERE column_name = 'sensor_601_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_601_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_601_0') AS sensor_601_0,
    (coalesce(s.sensor_745_0, (SELECT median FROM scaling WHERE column_name = 'sensor_745_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_745_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_745_0') AS sensor_745_0,
    (coalesce(s.sensor_167_0, (SELECT median FROM scaling WHERE column_name = 'sensor_167_0')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_0')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_0') AS sensor_167_0,
    (coalesce(s.sensor_167_1, (SELECT median FROM scaling WHERE column_name = 'sensor_167_1')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_1')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_1') AS sensor_167_1,
    (coalesce(s.sensor_167_2, (SELECT median FROM scaling WHERE column_name = 'sensor_167_2')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_2')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_2') AS sensor_167_2,
    (coalesce(s.sensor_167_3, (SELECT median FROM scaling WHERE column_name = 'sensor_167_3')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_3')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_3') AS sensor_167_3,
    (coalesce(s.sensor_167_4, (SELECT median FROM scaling WHERE column_name = 'sensor_167_4')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_4')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_4') AS sensor_167_4,
    (coalesce(s.sensor_167_5, (SELECT median FROM scaling WHERE column_name = 'sensor_167_5')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_5')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_5') AS sensor_167_5,
    (coalesce(s.sensor_167_6, (SELECT median FROM scaling WHERE column_name = 'sensor_167_6')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_6')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_6') AS sensor_167_6,
    (coalesce(s.sensor_167_7, (SELECT median FROM scaling WHERE column_name = 'sensor_167_7')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_7')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_7') AS sensor_167_7,
    (coalesce(s.sensor_167_8, (SELECT median FROM scaling WHERE column_name = 'sensor_167_8')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_8')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_8') AS sensor_167_8,
    (coalesce(s.sensor_167_9, (SELECT median FROM scaling WHERE column_name = 'sensor_167_9')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_9')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_9') AS sensor_167_9,
    (coalesce(s.sensor_171_0_rolling_mean, (SELECT median FROM scaling WHERE column_name = 'sensor_171_0_rolling_mean')) - (SELECT median FROM scaling WHERE column_name = 'sensor_171_0_rolling_mean')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_171_0_rolling_mean') AS sensor_171_0_rolling_mean,
    (coalesce(s.sensor_171_0_rolling_std, (SELECT median FROM scaling WHERE column_name = 'sensor_171_0_rolling_std')) - (SELECT median FROM scaling WHERE column_name = 'sensor_171_0_rolling_std')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_171_0_rolling_std') AS sensor_171_0_rolling_std,
    (coalesce(s.sensor_171_0_diff, (SELECT median FROM scaling WHERE column_name = 'sensor_171_0_diff')) - (SELECT median FROM scaling WHERE column_name = 'sensor_171_0_diff')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_171_0_diff') AS sensor_171_0_diff,
    (coalesce(s.sensor_666_0_rolling_mean, (SELECT median FROM scaling WHERE column_name = 'sensor_666_0_rolling_mean')) - (SELECT median FROM scaling WHERE column_name = 'sensor_666_0_rolling_mean')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_666_0_rolling_mean') AS sensor_666_0_rolling_mean,
    (coalesce(s.sensor_666_0_rolling_std, (SELECT median FROM scaling WHERE column_name = 'sensor_666_0_rolling_std')) - (SELECT median FROM scaling WHERE column_name = 'sensor_666_0_rolling_std')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_666_0_rolling_std') AS sensor_666_0_rolling_std,
    (coalesce(s.sensor_666_0_diff, (SELECT median FROM scaling WHERE column_name = 'sensor_666_0_diff')) - (SELECT median FROM scaling WHERE column_name = 'sensor_666_0_diff')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_666_0_diff') AS sensor_666_0_diff,
    (coalesce(s.sensor_427_0_rolling_mean, (SELECT median FROM scaling WHERE column_name = 'sensor_427_0_rolling_mean')) - (SELECT median FROM scaling WHERE column_name = 'sensor_427_0_rolling_mean')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_427_0_rolling_mean') AS sensor_427_0_rolling_mean,
    (coalesce(s.sensor_427_0_rolling_std, (SELECT median FROM scaling WHERE column_name = 'sensor_427_0_rolling_std')) - (SELECT median FROM scaling WHERE column_name = 'sensor_427_0_rolling_std')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_427_0_rolling_std') AS sensor_427_0_rolling_std,
    (coalesce(s.sensor_427_0_diff, (SELECT median FROM scaling WHERE column_name = 'sensor_427_0_diff')) - (SELECT median FROM scaling WHERE column_name = 'sensor_427_0_diff')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_427_0_diff') AS sensor_427_0_diff,
    (coalesce(s.sensor_837_0_rolling_mean, (SELECT median FROM scaling WHERE column_name = 'sensor_837_0_rolling_mean')) - (SELECT median FROM scaling WHERE column_name = 'sensor_837_0_rolling_mean')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_837_0_rolling_mean') AS sensor_837_0_rolling_mean,
    (coalesce(s.sensor_837_0_rolling_std, (SELECT median FROM scaling WHERE column_name = 'sensor_837_0_rolling_std')) - (SELECT median FROM scaling WHERE column_name = 'sensor_837_0_rolling_std')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_837_0_rolling_std') AS sensor_837_0_rolling_std,
    (coalesce(s.sensor_837_0_diff, (SELECT median FROM scaling WHERE column_name = 'sensor_837_0_diff')) - (SELECT median FROM scaling WHERE column_name = 'sensor_837_0_diff')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_837_0_diff') AS sensor_837_0_diff,
    (coalesce(s.sensor_167_0_rolling_mean, (SELECT median FROM scaling WHERE column_name = 'sensor_167_0_rolling_mean')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_0_rolling_mean')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_0_rolling_mean') AS sensor_167_0_rolling_mean,
    (coalesce(s.sensor_167_0_rolling_std, (SELECT median FROM scaling WHERE column_name = 'sensor_167_0_rolling_std')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_0_rolling_std')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_0_rolling_std') AS sensor_167_0_rolling_std,
    (coalesce(s.sensor_167_0_diff, (SELECT median FROM scaling WHERE column_name = 'sensor_167_0_diff')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_0_diff')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_0_diff') AS sensor_167_0_diff,
    (coalesce(s.sensor_167_hist_com, (SELECT median FROM scaling WHERE column_name = 'sensor_167_hist_com')) - (SELECT median FROM scaling WHERE column_name = 'sensor_167_hist_com')) / (SELECT scale FROM scaling WHERE column_name = 'sensor_167_hist_com') AS sensor_167_hist_com
FROM scoring s
),
scaled AS (
    SELECT *, coalesce(raw_spec_0, (SELECT mode FROM modes WHERE column_name = 'spec_0')) AS fill_spec_0, coalesce(raw_spec_1, (SELECT mode FROM modes WHERE column_name = 'spec_1')) AS fill_spec_1, coalesce(raw_spec_2, (SELECT mode FROM modes WHERE column_name = 'spec_2')) AS fill_spec_2, coalesce(raw_spec_3, (SELECT mode FROM modes WHERE column_name = 'spec_3')) AS fill_spec_3, coalesce(raw_spec_4, (SELECT mode FROM modes WHERE column_name = 'spec_4')) AS fill_spec_4, coalesce(raw_spec_5, (SELECT mode FROM modes WHERE column_name = 'spec_5')) AS fill_spec_5, coalesce(raw_spec_6, (SELECT mode FROM modes WHERE column_name = 'spec_6')) AS fill_spec_6, coalesce(raw_spec_7, (SELECT mode FROM modes WHERE column_name = 'spec_7')) AS fill_spec_7
    FROM scaled_raw
)
SELECT Asset_ID, split,
    list_concat(
        [sensor_171_0, sensor_666_0, sensor_427_0, sensor_837_0, sensor_212_0, sensor_318_0, sensor_380_0, sensor_512_0, sensor_601_0, sensor_745_0, sensor_167_0, sensor_167_1, sensor_167_2, sensor_167_3, sensor_167_4, sensor_167_5, sensor_167_6, sensor_167_7, sensor_167_8, sensor_167_9, sensor_171_0_rolling_mean, sensor_171_0_rolling_std, sensor_171_0_diff, sensor_666_0_rolling_mean, sensor_666_0_rolling_std, sensor_666_0_diff, sensor_427_0_rolling_mean, sensor_427_0_rolling_std, sensor_427_0_diff, sensor_837_0_rolling_mean, sensor_837_0_rolling_std, sensor_837_0_diff, sensor_167_0_rolling_mean, sensor_167_0_rolling_std, sensor_167_0_diff, sensor_167_hist_com],
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_0'), lambda x: CASE WHEN x = fill_spec_0 THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_1'), lambda x: CASE WHEN x = fill_spec_1 THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_2'), lambda x: CASE WHEN x = fill_spec_2 THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_3'), lambda x: CASE WHEN x = fill_spec_3 THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_4'), lambda x: CASE WHEN x = fill_spec_4 THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_5'), lambda x: CASE WHEN x = fill_spec_5 THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_6'), lambda x: CASE WHEN x = fill_spec_6 THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT list(category ORDER BY position) FROM vocabulary WHERE column_name = 'spec_7'), lambda x: CASE WHEN x = fill_spec_7 THEN 1.0 ELSE 0.0 END)
    ) AS features,
    label
FROM scaled
