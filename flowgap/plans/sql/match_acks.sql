-- Earliest covering ACK per distinct segment, as a plain theta self-join.
WITH p AS (SELECT DISTINCT * FROM packets),
seg AS (SELECT DISTINCT capture_id, stream, timestamp_us, seqnum, sent FROM p)
SELECT s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent, MIN(a.timestamp_us) AS ack_ts_us
FROM seg s JOIN p a
  ON a.capture_id = s.capture_id AND a.stream = s.stream AND a.sent <> s.sent AND s.seqnum < a.acknum
GROUP BY s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent
