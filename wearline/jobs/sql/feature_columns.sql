WITH described AS (
    SELECT column_name, column_type, row_number() OVER () AS ordinal FROM (DESCRIBE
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
)
SELECT Asset_ID, time, sensor_171_0, sensor_666_0, sensor_427_0, sensor_837_0, sensor_212_0, sensor_318_0, sensor_380_0, sensor_512_0, sensor_601_0, sensor_745_0, sensor_167_0, sensor_167_1, sensor_167_2, sensor_167_3, sensor_167_4, sensor_167_5, sensor_167_6, sensor_167_7, sensor_167_8, sensor_167_9, sensor_171_0_rolling_mean, sensor_171_0_rolling_std, sensor_171_0_diff, sensor_666_0_rolling_mean, sensor_666_0_rolling_std, sensor_666_0_diff, sensor_427_0_rolling_mean, sensor_427_0_rolling_std, sensor_427_0_diff, sensor_837_0_rolling_mean, sensor_837_0_rolling_std, sensor_837_0_diff, sensor_167_0_rolling_mean, sensor_167_0_rolling_std, sensor_167_0_diff, sensor_167_hist_com, spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7, length_of_study_time_step, in_study_repair, rul,
    CASE WHEN rul IS NULL OR NOT isfinite(rul) THEN 0 WHEN rul <= 6 THEN 4 WHEN rul <= 12 THEN 3
         WHEN rul <= 24 THEN 2 WHEN rul <= 48 THEN 1 ELSE 0 END AS label
FROM joined
    )
),
features AS (
    SELECT column_name, column_type, row_number() OVER (ORDER BY ordinal) AS position
    FROM described
    WHERE column_name NOT IN ('Asset_ID', 'time', 'length_of_study_time_step', 'in_study_repair', 'rul', 'label')
)
SELECT CAST(position AS INTEGER) AS position, column_name,
    CASE WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role
FROM features
