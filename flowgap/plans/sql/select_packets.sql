-- Every distinct packet (no restriction given).
WITH p AS (SELECT DISTINCT * FROM packets)
SELECT * FROM p
