WITH pairs AS (
    SELECT p.run, p.id, l.label AS true_label, p.label AS predicted
    FROM (SELECT DISTINCT run, id, label FROM drive_predictions) p
    JOIN (SELECT DISTINCT id, label FROM drive_labels) l ON p.id = l.id
)
SELECT run, id, true_label, predicted,
    CAST([[0, 1, 3], [4, 0, 2], [15, 5, 0]][true_label + 1][predicted + 1] AS BIGINT) AS cost
FROM pairs
