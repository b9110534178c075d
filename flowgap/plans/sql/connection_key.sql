-- Direction-free endpoint pair per packet (address text order, then port).
WITH p AS (SELECT DISTINCT * FROM packets),
k AS (
  SELECT *,
    (src IS NOT NULL AND dst IS NOT NULL AND src_port IS NOT NULL AND dst_port IS NOT NULL) AS complete,
    (src < dst OR (src = dst AND src_port <= dst_port)) AS src_low
  FROM p
),
kk AS (
  SELECT *,
    CASE WHEN complete THEN CASE WHEN src_low THEN src ELSE dst END END AS lo_ip,
    CASE WHEN complete THEN CASE WHEN src_low THEN src_port ELSE dst_port END END AS lo_port,
    CASE WHEN complete THEN CASE WHEN src_low THEN dst ELSE src END END AS hi_ip,
    CASE WHEN complete THEN CASE WHEN src_low THEN dst_port ELSE src_port END END AS hi_port
  FROM k
)
SELECT capture_id, frame_no, lo_ip, lo_port, hi_ip, hi_port FROM kk
