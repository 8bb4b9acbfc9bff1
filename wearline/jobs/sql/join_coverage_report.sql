WITH joins AS (
    SELECT 'train_trucks' AS "left", 'truck_specs' AS "right", l.k, l.k IN (SELECT vehicle_id FROM truck_specs) AS hit
    FROM (SELECT DISTINCT vehicle_id AS k FROM truck_readouts WHERE split = 'train') l
    UNION ALL
    SELECT 'train_trucks', 'truck_tte', l.k, l.k IN (SELECT vehicle_id FROM truck_tte)
    FROM (SELECT DISTINCT vehicle_id AS k FROM truck_readouts WHERE split = 'train') l
    UNION ALL
    SELECT 'validation_trucks', 'truck_labels', l.k, l.k IN (SELECT vehicle_id FROM truck_labels)
    FROM (SELECT DISTINCT vehicle_id AS k FROM truck_readouts WHERE split = 'validation') l
    UNION ALL
    SELECT 'eval_drives', 'drive_ids', NULL, l.k IN (SELECT serial_number FROM drive_ids)
    FROM (SELECT DISTINCT serial_number AS k FROM drive_days WHERE split IN ('val', 'test')) l
    UNION ALL
    SELECT 'drive_ids', 'drive_labels', l.k, l.k IN (SELECT id FROM drive_labels)
    FROM (SELECT DISTINCT id AS k FROM drive_ids) l
)
SELECT "left", "right", count(*) AS keys, count(*) FILTER (WHERE hit) AS matched,
    count(*) FILTER (WHERE NOT hit) AS unmatched
FROM joins GROUP BY "left", "right"
