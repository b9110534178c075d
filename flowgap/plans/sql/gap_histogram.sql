-- Equal-width histogram of backward series per connection.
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
  SELECT capture_id, stream, metric, COUNT(*) AS n, MIN(v) AS lo, MAX(v) AS hi,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM ser GROUP BY ALL
),
bn AS (
  SELECT *, CAST(CASE WHEN n < 2 THEN 1 WHEN iqr > 0
    THEN LEAST(50, CEIL((hi - lo) / (2 * iqr * POW(n, -1.0 / 3)))) ELSE FLOOR(SQRT(n)) END AS INTEGER) AS bins
  FROM st
),
bw AS (SELECT *, (hi - lo) / bins AS w FROM bn),
bk AS (
  SELECT ser.capture_id, ser.stream, ser.metric, bins, lo, w,
    CAST(CASE WHEN w > 0 THEN LEAST(FLOOR((v - lo) / w) + 1, bins) ELSE 1 END AS INTEGER) AS bucket
  FROM ser JOIN bw USING (capture_id, stream, metric)
)
SELECT capture_id, stream, metric, bins, bucket, lo + (bucket - 1) * w AS lower, lo + bucket * w AS upper, COUNT(*) AS count
FROM bk GROUP BY capture_id, stream, metric, bins, bucket, lo, w
