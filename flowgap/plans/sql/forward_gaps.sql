-- Forward gap rows: service-port segments matched against all packets, next minus current, positive only.
WITH p AS (SELECT DISTINCT * FROM packets),
seg AS (
  SELECT DISTINCT capture_id, stream, timestamp_us, seqnum, sent FROM p
  WHERE (CASE WHEN sent THEN dst_port ELSE src_port END) = 1024
),
m AS (
  SELECT s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent, MIN(a.timestamp_us) AS ack_ts_us
  FROM seg s JOIN p a
    ON a.capture_id = s.capture_id AND a.stream = s.stream AND a.sent <> s.sent AND s.seqnum < a.acknum
  GROUP BY s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent
),
g AS (
  SELECT *,
    LEAD(seqnum) OVER w - seqnum AS seqlength,
    LEAD(timestamp_us) OVER w - timestamp_us AS gin_us,
    LEAD(ack_ts_us) OVER w - ack_ts_us AS gack_us
  FROM m
  WINDOW w AS (PARTITION BY capture_id, stream ORDER BY timestamp_us, seqnum, sent)
)
SELECT * FROM g WHERE seqlength > 0 AND gin_us > 0 AND gack_us > 0
