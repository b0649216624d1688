SELECT request_id, label, labeled_at, source, n_labels FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY labeled_at DESC, label DESC, source) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_labels
    FROM feedback WHERE label IS NOT NULL) WHERE rn = 1
