WITH pairs AS (
    SELECT p.run, p.id, l.class_label AS true_label, p.label AS predicted
    FROM (SELECT DISTINCT run, id, label FROM truck_predictions) p
    JOIN (SELECT DISTINCT vehicle_id, class_label FROM truck_labels) l ON p.id = l.vehicle_id
),
classes AS (
    SELECT DISTINCT run, true_label AS k FROM pairs UNION SELECT DISTINCT run, predicted FROM pairs
),
stats AS (
    SELECT c.run, c.k,
        (SELECT count(*) FROM pairs x WHERE x.run = c.run AND x.true_label = c.k AND x.predicted = c.k) AS tp,
        (SELECT count(*) FROM pairs x WHERE x.run = c.run AND x.true_label = c.k) AS support,
        (SELECT count(*) FROM pairs x WHERE x.run = c.run AND x.predicted = c.k) AS predicted
    FROM classes c
),
f1 AS (
    SELECT *, CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0.0 END AS f1
    FROM stats
)
SELECT run, count(*) AS classes, avg(f1) AS macro_f1 FROM f1 GROUP BY run
