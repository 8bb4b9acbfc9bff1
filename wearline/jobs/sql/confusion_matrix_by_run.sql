WITH pairs AS (
    SELECT p.run, p.id, l.class_label AS true_label, p.label AS predicted
    FROM (SELECT DISTINCT run, id, label FROM truck_predictions) p
    JOIN (SELECT DISTINCT vehicle_id, class_label FROM truck_labels) l ON p.id = l.vehicle_id
),
costs AS (
    SELECT *, [[0, 20, 30, 40, 50], [200, 0, 20, 30, 40], [300, 200, 0, 20, 30],
               [400, 300, 200, 0, 20], [500, 400, 300, 200, 0]][true_label + 1][predicted + 1] AS cost
    FROM pairs
),
classes AS (
    SELECT DISTINCT run, true_label AS c FROM pairs UNION SELECT DISTINCT run, predicted FROM pairs
)
SELECT t.run, t.c AS true_label, p.c AS predicted,
    (SELECT count(*) FROM pairs x WHERE x.run = t.run AND x.true_label = t.c AND x.predicted = p.c) AS count
FROM classes t JOIN classes p ON t.run = p.run
