-- Gaussian kernel density of backward series per connection on a 100-point grid.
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
),
ser AS (
  SELECT capture_id, stream, 'l' AS metric, CAST(seqlength AS DOUBLE) AS v FROM bg UNION ALL
  SELECT capture_id, stream, 'gin', CAST(gin_us AS DOUBLE) FROM bg UNION ALL
  SELECT capture_id, stream, 'gack', CAST(gack_us AS DOUBLE) FROM bg
),
st AS (
  SELECT capture_id, stream, metric, COUNT(*) AS n, STDDEV_SAMP(v) AS s, MIN(v) AS lo, MAX(v) AS hi
  FROM ser GROUP BY ALL HAVING COUNT(*) >= 2 AND STDDEV_SAMP(v) > 0
),
hh AS (SELECT *, s * POW(n, -0.2) AS h FROM st),
grid AS (
  SELECT capture_id, stream, metric, n, h, CAST(i AS INTEGER) AS point,
    lo - 3 * h + i * (hi - lo + 6 * h) / 99 AS x
  FROM hh, range(100) r(i)
)
SELECT g.capture_id, g.stream, g.metric, g.point, g.x,
  SUM(EXP(-POW(g.x - ser.v, 2) / (2 * g.h * g.h))) / (g.n * g.h * SQRT(2 * PI())) AS density
FROM grid g JOIN ser USING (capture_id, stream, metric)
GROUP BY g.capture_id, g.stream, g.metric, g.point, g.x, g.n, g.h
