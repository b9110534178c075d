-- Most frequent forward advance, send gap and ACK gap per connection, smallest on ties.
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
g0 AS (
  SELECT *,
    LEAD(seqnum) OVER w - seqnum AS seqlength,
    LEAD(timestamp_us) OVER w - timestamp_us AS gin_us,
    LEAD(ack_ts_us) OVER w - ack_ts_us AS gack_us
  FROM m WINDOW w AS (PARTITION BY capture_id, stream ORDER BY timestamp_us, seqnum, sent)
),
g AS (SELECT * FROM g0 WHERE seqlength > 0 AND gin_us > 0 AND gack_us > 0),
md AS (
  SELECT capture_id, stream, 'l' AS k, seqlength AS v FROM g UNION ALL
  SELECT capture_id, stream, 'gin', gin_us FROM g UNION ALL
  SELECT capture_id, stream, 'gack', gack_us FROM g
),
cnt AS (SELECT capture_id, stream, k, v, COUNT(*) AS c FROM md GROUP BY ALL),
best AS (SELECT capture_id, stream, k, FIRST(v ORDER BY c DESC, v) AS v FROM cnt GROUP BY ALL)
SELECT capture_id, stream,
  MAX(CASE WHEN k = 'l' THEN v END) AS l_mode,
  MAX(CASE WHEN k = 'gin' THEN v END) AS gin_mode_us,
  MAX(CASE WHEN k = 'gack' THEN v END) AS gack_mode_us
FROM best GROUP BY capture_id, stream
