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
latest AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY split, Asset_ID ORDER BY time DESC) AS pick FROM truck_panel)
    WHERE pick = 1
),
specs AS (SELECT DISTINCT vehicle_id, spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7 FROM truck_specs),
tte AS (SELECT DISTINCT vehicle_id, length_of_study_time_step, in_study_repair FROM truck_tte),
labels AS (SELECT DISTINCT vehicle_id, class_label FROM truck_labels),
train AS (
    SELECT l.*, s.spec_0, s.spec_1, s.spec_2, s.spec_3, s.spec_4, s.spec_5, s.spec_6, s.spec_7, t.length_of_study_time_step, t.in_study_repair,
        CASE WHEN t.in_study_repair = 1 AND t.length_of_study_time_step IS NOT NULL
             THEN greatest(t.length_of_study_time_step - l.time, 0) END AS rul
    FROM latest l JOIN specs s ON l.Asset_ID = s.vehicle_id JOIN tte t ON l.Asset_ID = t.vehicle_id
    WHERE l.split = 'train'
),
splits AS (
SELECT split, Asset_ID AS vehicle_id, time AS time_step, sensor_171_0, sensor_666_0, sensor_427_0, sensor_837_0, sensor_212_0, sensor_318_0, sensor_380_0, sensor_512_0, sensor_601_0, sensor_745_0, sensor_167_0, sensor_167_1, sensor_167_2, sensor_167_3, sensor_167_4, sensor_167_5, sensor_167_6, sensor_167_7, sensor_167_8, sensor_167_9, spec_0, spec_1, spec_2, spec_3, spec_4, spec_5, spec_6, spec_7,
    length_of_study_time_step, in_study_repair, rul,
    CASE WHEN rul IS NULL OR NOT isfinite(rul) THEN 0 WHEN rul <= 6 THEN 4 WHEN rul <= 12 THEN 3
         WHEN rul <= 24 THEN 2 WHEN rul <= 48 THEN 1 ELSE 0 END AS label
FROM train
UNION ALL
SELECT l.split, l.Asset_ID, l.time, l.sensor_171_0, l.sensor_666_0, l.sensor_427_0, l.sensor_837_0, l.sensor_212_0, l.sensor_318_0, l.sensor_380_0, l.sensor_512_0, l.sensor_601_0, l.sensor_745_0, l.sensor_167_0, l.sensor_167_1, l.sensor_167_2, l.sensor_167_3, l.sensor_167_4, l.sensor_167_5, l.sensor_167_6, l.sensor_167_7, l.sensor_167_8, l.sensor_167_9, s.spec_0, s.spec_1, s.spec_2, s.spec_3, s.spec_4, s.spec_5, s.spec_6, s.spec_7,
    CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), b.class_label
FROM latest l JOIN specs s ON l.Asset_ID = s.vehicle_id JOIN labels b ON l.Asset_ID = b.vehicle_id
WHERE l.split = 'validation'
UNION ALL
SELECT l.split, l.Asset_ID, l.time, l.sensor_171_0, l.sensor_666_0, l.sensor_427_0, l.sensor_837_0, l.sensor_212_0, l.sensor_318_0, l.sensor_380_0, l.sensor_512_0, l.sensor_601_0, l.sensor_745_0, l.sensor_167_0, l.sensor_167_1, l.sensor_167_2, l.sensor_167_3, l.sensor_167_4, l.sensor_167_5, l.sensor_167_6, l.sensor_167_7, l.sensor_167_8, l.sensor_167_9, s.spec_0, s.spec_1, s.spec_2, s.spec_3, s.spec_4, s.spec_5, s.spec_6, s.spec_7,
    CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER)
FROM latest l JOIN specs s ON l.Asset_ID = s.vehicle_id
WHERE l.split = 'test'
),
drive_panel AS (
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
drive_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY split, Asset_ID ORDER BY time DESC) AS pick
        FROM drive_panel WHERE split IN ('val', 'test'))
    WHERE pick = 1
),
evals AS (
SELECT l.split, i.id, l.Asset_ID AS serial_number, l.time AS date, l.model, l.capacity_bytes,
    l.smart_1_raw, l.smart_5_raw, l.smart_9_raw, l.smart_12_raw, l.smart_187_raw, l.smart_188_raw, l.smart_194_raw, l.smart_197_raw, l.smart_198_raw, l.smart_199_raw, l.smart_241_raw, l.smart_255_raw, b.label
FROM drive_latest l
JOIN (SELECT DISTINCT serial_number, id FROM drive_ids) i ON l.Asset_ID = i.serial_number
JOIN (SELECT DISTINCT id, label FROM drive_labels) b ON i.id = b.id
),
labelled AS (
    SELECT 'truck_validation' AS "table", label FROM splits WHERE split = 'validation'
    UNION ALL
    SELECT 'drive_' || split, label FROM evals
)
SELECT "table", label, count(*) AS rows,
    count(*) / sum(count(*)) OVER (PARTITION BY "table") AS share
FROM labelled GROUP BY "table", label
