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
centres AS (
    SELECT Asset_ID, time,
        CASE WHEN coalesce(sensor_167_0, 0) + coalesce(sensor_167_1, 0) + coalesce(sensor_167_2, 0) + coalesce(sensor_167_3, 0) + coalesce(sensor_167_4, 0) + coalesce(sensor_167_5, 0) + coalesce(sensor_167_6, 0) + coalesce(sensor_167_7, 0) + coalesce(sensor_167_8, 0) + coalesce(sensor_167_9, 0) > 0
             THEN (1 * coalesce(sensor_167_1, 0) + 2 * coalesce(sensor_167_2, 0) + 3 * coalesce(sensor_167_3, 0) + 4 * coalesce(sensor_167_4, 0) + 5 * coalesce(sensor_167_5, 0) + 6 * coalesce(sensor_167_6, 0) + 7 * coalesce(sensor_167_7, 0) + 8 * coalesce(sensor_167_8, 0) + 9 * coalesce(sensor_167_9, 0)) / (coalesce(sensor_167_0, 0) + coalesce(sensor_167_1, 0) + coalesce(sensor_167_2, 0) + coalesce(sensor_167_3, 0) + coalesce(sensor_167_4, 0) + coalesce(sensor_167_5, 0) + coalesce(sensor_167_6, 0) + coalesce(sensor_167_7, 0) + coalesce(sensor_167_8, 0) + coalesce(sensor_167_9, 0)) END AS sensor_167_hist_com
    FROM truck_panel
)
SELECT Asset_ID, time, sensor_167_hist_com,
    sensor_167_hist_com - lag(sensor_167_hist_com) OVER (PARTITION BY Asset_ID ORDER BY time) AS sensor_167_hist_com_diff
FROM centres
