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
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY split, Asset_ID ORDER BY time DESC) AS pick
        FROM drive_panel WHERE split IN ('val', 'test'))
    WHERE pick = 1
),
evals AS (
SELECT l.split, i.id, l.Asset_ID AS serial_number, l.time AS date, l.model, l.capacity_bytes,
    l.smart_1_raw, l.smart_5_raw, l.smart_9_raw, l.smart_12_raw, l.smart_187_raw, l.smart_188_raw, l.smart_194_raw, l.smart_197_raw, l.smart_198_raw, l.smart_199_raw, l.smart_241_raw, l.smart_255_raw, b.label
FROM latest l
JOIN (SELECT DISTINCT serial_number, id FROM drive_ids) i ON l.Asset_ID = i.serial_number
JOIN (SELECT DISTINCT id, label FROM drive_labels) b ON i.id = b.id
),
model_mode AS (
    SELECT model AS mode FROM horizon WHERE model IS NOT NULL GROUP BY model ORDER BY count(*) DESC, model LIMIT 1
),
vocabulary AS (
    SELECT list(DISTINCT coalesce(h.model, m.mode) ORDER BY coalesce(h.model, m.mode)) AS models
    FROM horizon h CROSS JOIN model_mode m WHERE coalesce(h.model, m.mode) IS NOT NULL
)
SELECT e.split, e.id,
    list_concat(
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(capacity_bytes AS DOUBLE)) THEN NULL ELSE capacity_bytes END) FROM horizon) > 0 THEN [CAST(coalesce(e.capacity_bytes, (SELECT median(capacity_bytes) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_1_raw AS DOUBLE)) THEN NULL ELSE smart_1_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_1_raw, (SELECT median(smart_1_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_5_raw AS DOUBLE)) THEN NULL ELSE smart_5_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_5_raw, (SELECT median(smart_5_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_9_raw AS DOUBLE)) THEN NULL ELSE smart_9_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_9_raw, (SELECT median(smart_9_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_12_raw AS DOUBLE)) THEN NULL ELSE smart_12_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_12_raw, (SELECT median(smart_12_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_187_raw AS DOUBLE)) THEN NULL ELSE smart_187_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_187_raw, (SELECT median(smart_187_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_188_raw AS DOUBLE)) THEN NULL ELSE smart_188_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_188_raw, (SELECT median(smart_188_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_194_raw AS DOUBLE)) THEN NULL ELSE smart_194_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_194_raw, (SELECT median(smart_194_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_197_raw AS DOUBLE)) THEN NULL ELSE smart_197_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_197_raw, (SELECT median(smart_197_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_198_raw AS DOUBLE)) THEN NULL ELSE smart_198_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_198_raw, (SELECT median(smart_198_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_199_raw AS DOUBLE)) THEN NULL ELSE smart_199_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_199_raw, (SELECT median(smart_199_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_241_raw AS DOUBLE)) THEN NULL ELSE smart_241_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_241_raw, (SELECT median(smart_241_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        CASE WHEN (SELECT count(CASE WHEN isnan(CAST(smart_255_raw AS DOUBLE)) THEN NULL ELSE smart_255_raw END) FROM horizon) > 0 THEN [CAST(coalesce(e.smart_255_raw, (SELECT median(smart_255_raw) FROM horizon)) AS DOUBLE)] ELSE [] END,
        list_transform((SELECT models FROM vocabulary),
                       lambda x: CASE WHEN x = e.fill_model THEN 1.0 ELSE 0.0 END)
    ) AS features,
    e.label
FROM (SELECT *, coalesce(model, (SELECT mode FROM model_mode)) AS fill_model FROM evals) e
