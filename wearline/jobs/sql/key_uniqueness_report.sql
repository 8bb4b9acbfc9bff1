WITH checks AS (
    SELECT 'truck_specs' AS "table", 'vehicle_id' AS "column", count(*) AS rows,
        count(DISTINCT vehicle_id) AS distinct_values, (SELECT count(*) FROM (SELECT DISTINCT * FROM truck_specs)) AS distinct_rows,
        count(*) - count(vehicle_id) AS nulls FROM truck_specs
    UNION ALL
    SELECT 'truck_tte', 'vehicle_id', count(*), count(DISTINCT vehicle_id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM truck_tte)), count(*) - count(vehicle_id) FROM truck_tte
    UNION ALL
    SELECT 'truck_labels', 'vehicle_id', count(*), count(DISTINCT vehicle_id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM truck_labels)), count(*) - count(vehicle_id) FROM truck_labels
    UNION ALL
    SELECT 'drive_ids', 'serial_number', count(*), count(DISTINCT serial_number),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM drive_ids)), count(*) - count(serial_number) FROM drive_ids
    UNION ALL
    SELECT 'drive_ids', 'id', count(*), count(DISTINCT id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM drive_ids)), count(*) - count(id) FROM drive_ids
    UNION ALL
    SELECT 'drive_labels', 'id', count(*), count(DISTINCT id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM drive_labels)), count(*) - count(id) FROM drive_labels
)
SELECT "table", "column", rows, distinct_values, distinct_rows,
    rows = distinct_values AND nulls = 0 AS "unique",
    distinct_rows = distinct_values AS unique_after_repeats
FROM checks
