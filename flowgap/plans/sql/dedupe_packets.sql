-- Stored, distinct and removed packet rows per capture.
WITH p AS (SELECT DISTINCT * FROM packets),
r AS (SELECT capture_id, COUNT(*) AS n_rows FROM packets GROUP BY capture_id),
d AS (SELECT capture_id, COUNT(*) AS n_distinct FROM p GROUP BY capture_id)
SELECT capture_id, n_rows, n_distinct, n_rows - n_distinct AS n_removed FROM r JOIN d USING (capture_id)
