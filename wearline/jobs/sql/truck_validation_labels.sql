SELECT DISTINCT vehicle_id, CAST(class_label AS INTEGER) AS y FROM truck_labels
