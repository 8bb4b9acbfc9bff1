WITH counts AS (
    SELECT 'vehicle_id' AS column_name, count(*) AS rows, count(vehicle_id) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'time_step' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(time_step AS DOUBLE)) THEN NULL ELSE time_step END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_171_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_171_0 AS DOUBLE)) THEN NULL ELSE sensor_171_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_666_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_666_0 AS DOUBLE)) THEN NULL ELSE sensor_666_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_427_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_427_0 AS DOUBLE)) THEN NULL ELSE sensor_427_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_837_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_837_0 AS DOUBLE)) THEN NULL ELSE sensor_837_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_212_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_212_0 AS DOUBLE)) THEN NULL ELSE sensor_212_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_318_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_318_0 AS DOUBLE)) THEN NULL ELSE sensor_318_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_380_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_380_0 AS DOUBLE)) THEN NULL ELSE sensor_380_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_512_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_512_0 AS DOUBLE)) THEN NULL ELSE sensor_512_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_601_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_601_0 AS DOUBLE)) THEN NULL ELSE sensor_601_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_745_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_745_0 AS DOUBLE)) THEN NULL ELSE sensor_745_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_0' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_0 AS DOUBLE)) THEN NULL ELSE sensor_167_0 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_1' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_1 AS DOUBLE)) THEN NULL ELSE sensor_167_1 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_2' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_2 AS DOUBLE)) THEN NULL ELSE sensor_167_2 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_3' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_3 AS DOUBLE)) THEN NULL ELSE sensor_167_3 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_4' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_4 AS DOUBLE)) THEN NULL ELSE sensor_167_4 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_5' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_5 AS DOUBLE)) THEN NULL ELSE sensor_167_5 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_6' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_6 AS DOUBLE)) THEN NULL ELSE sensor_167_6 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_7' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_7 AS DOUBLE)) THEN NULL ELSE sensor_167_7 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_8' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_8 AS DOUBLE)) THEN NULL ELSE sensor_167_8 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'sensor_167_9' AS column_name, count(*) AS rows, count(CASE WHEN isnan(CAST(sensor_167_9 AS DOUBLE)) THEN NULL ELSE sensor_167_9 END) AS non_null FROM truck_readouts
    UNION ALL
    SELECT 'split' AS column_name, count(*) AS rows, count(split) AS non_null FROM truck_readouts
),
columns AS (
    SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
        CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name = 'truck_readouts'
)
SELECT c.position, c.column_name, c.data_type, n.rows, n.non_null
FROM columns c JOIN counts n ON c.column_name = n.column_name
