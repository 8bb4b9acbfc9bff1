WITH pairs AS (
    SELECT p.run, p.id, l.label AS true_label, p.label AS predicted
    FROM (SELECT DISTINCT run, id, label FROM drive_predictions) p
    JOIN (SELECT DISTINCT id, label FROM drive_labels) l ON p.id = l.id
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
per_run AS (
    SELECT run, count(*) AS pairs, avg(CASE WHEN true_label = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
        sum([[0, 1, 3], [4, 0, 2], [15, 5, 0]][true_label + 1][predicted + 1]) AS total_cost
    FROM pairs GROUP BY run
),
per_f1 AS (
    SELECT run, avg(f1) AS macro_f1, sum(support * f1) AS wf1 FROM f1 GROUP BY run
)
SELECT r.run, r.pairs, r.accuracy, f.macro_f1, f.wf1 / r.pairs AS weighted_f1, CAST(r.total_cost AS BIGINT) AS total_cost
FROM per_run r JOIN per_f1 f ON r.run = f.run
