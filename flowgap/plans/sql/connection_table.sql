-- One row per connection: endpoints, counts, time span and service port.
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
SELECT capture_id, stream,
  FIRST(lo_ip ORDER BY frame_no) AS lo_ip, FIRST(lo_port ORDER BY frame_no) AS lo_port,
  FIRST(hi_ip ORDER BY frame_no) AS hi_ip, FIRST(hi_port ORDER BY frame_no) AS hi_port, COUNT(*) AS n_packets, COUNT(*) FILTER (WHERE sent) AS n_sent,
  COUNT(*) FILTER (WHERE ack) AS n_ack, MIN(timestamp_us) AS first_ts_us, MAX(timestamp_us) AS last_ts_us,
  FIRST(CASE WHEN sent THEN dst_port ELSE src_port END ORDER BY frame_no) AS service_port
FROM kk GROUP BY capture_id, stream
