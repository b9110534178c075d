-- Backward gaps of sent matched segments: current minus previous, zeros first.
WITH p AS (SELECT DISTINCT * FROM packets),
seg AS (SELECT DISTINCT capture_id, stream, timestamp_us, seqnum, sent FROM p),
m AS (
  SELECT s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent, MIN(a.timestamp_us) AS ack_ts_us
  FROM seg s JOIN p a
    ON a.capture_id = s.capture_id AND a.stream = s.stream AND a.sent <> s.sent AND s.seqnum < a.acknum
  GROUP BY s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent
),
b AS (
  SELECT capture_id, stream, timestamp_us, seqnum, ack_ts_us,
    LAG(seqnum) OVER w AS prev_seqnum, LAG(timestamp_us) OVER w AS prev_ts_us, LAG(ack_ts_us) OVER w AS prev_ack_ts_us
  FROM m WHERE sent WINDOW w AS (PARTITION BY capture_id, stream ORDER BY timestamp_us, seqnum)
),
bg AS (
  SELECT *, COALESCE(seqnum - prev_seqnum, 0) AS seqlength, COALESCE(timestamp_us - prev_ts_us, 0) AS gin_us,
    COALESCE(ack_ts_us - prev_ack_ts_us, 0) AS gack_us
  FROM b
)
SELECT capture_id, stream, timestamp_us, seqnum, ack_ts_us, prev_seqnum, prev_ts_us, prev_ack_ts_us, seqlength, gin_us, gack_us FROM bg
