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
),
per_class AS (
    SELECT run, CAST(k AS VARCHAR) AS entry,
        CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
        CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
        support
    FROM stats
),
with_f1 AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
    FROM per_class
)
SELECT run, entry, precision, recall, f1, support FROM with_f1
UNION ALL
SELECT run, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM with_f1 GROUP BY run
UNION ALL
SELECT run, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)
FROM with_f1 GROUP BY run
