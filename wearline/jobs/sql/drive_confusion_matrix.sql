WITH pairs AS (
    SELECT p.run, p.id, l.label AS true_label, p.label AS predicted
    FROM (SELECT DISTINCT run, id, label FROM drive_predictions) p
    JOIN (SELECT DISTINCT id, label FROM drive_labels) l ON p.id = l.id
),
classes AS (
    SELECT DISTINCT run, true_label AS c FROM pairs UNION SELECT DISTINCT run, predicted FROM pairs
),
cells AS (
    SELECT t.run, t.c AS true_label, p.c AS predicted,
        (SELECT count(*) FROM pairs x WHERE x.run = t.run AND x.true_label = t.c AND x.predicted = p.c) AS count
    FROM classes t JOIN classes p ON t.run = p.run
)
SELECT run, true_label, predicted, count,
    CAST(count * [[0, 1, 3], [4, 0, 2], [15, 5, 0]][true_label + 1][predicted + 1] AS BIGINT) AS cost
FROM cells
