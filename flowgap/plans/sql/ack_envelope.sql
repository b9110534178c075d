-- Smallest covering ACK number and latest covering ACK time per segment, with gaps.
WITH p AS (SELECT DISTINCT * FROM packets),
seg AS (SELECT DISTINCT capture_id, stream, timestamp_us, seqnum, sent FROM p),
e AS (
  SELECT s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent, MIN(a.acknum) AS min_acknum, MAX(a.timestamp_us) AS last_ack_ts_us
  FROM seg s JOIN p a ON a.capture_id = s.capture_id AND a.stream = s.stream AND a.sent <> s.sent AND s.seqnum < a.acknum
  GROUP BY ALL
)
SELECT *, timestamp_us - LAG(timestamp_us) OVER w AS gin_us, last_ack_ts_us - LAG(last_ack_ts_us) OVER w AS gack_us
FROM e WINDOW w AS (PARTITION BY capture_id, stream ORDER BY timestamp_us, seqnum, sent)
