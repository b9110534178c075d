-- Backward-gap modes and medians (bytes, microseconds) of captures with a link speed.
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
cf AS (SELECT DISTINCT ON (capture_id) capture_id, path, size_bytes, modified_at FROM capture_files),
nm AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM cf),
lay AS (
  SELECT *, regexp_full_match(name, 'dumpfile_[0-9]+_[0-9]+_[0-9]+(\..*)?') AS flat,
    CASE WHEN position('/' IN path) > 0 THEN regexp_extract(path, '([^/]*)/[^/]*$', 1) END AS parent
  FROM nm
),
ep0 AS (
  SELECT capture_id, path, name, flat,
    CASE WHEN flat THEN 'flat' ELSE 'main' END AS layout,
    CASE WHEN flat THEN regexp_extract(name, '^(dumpfile_[0-9]+_[0-9]+_[0-9]+)', 1) ELSE parent END AS experiment,
    CASE WHEN flat THEN string_split(regexp_extract(name, '^(dumpfile_[0-9]+_[0-9]+_[0-9]+)', 1), '_')[2:4]
         ELSE string_split(replace(parent, ',', '_'), '_')[1:4] END AS t
  FROM lay
),
ep AS (
  SELECT capture_id, path, name, layout, experiment,
    CASE WHEN regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS lbw,
    CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS nflow,
    CASE WHEN regexp_full_match(t[3], '[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS flowbw,
    CASE WHEN NOT flat AND regexp_full_match(t[4], '[0-9]+') THEN TRY_CAST(t[4] AS BIGINT) END AS main_flow_bw
  FROM ep0
),
bl AS (SELECT bg.*, ep.lbw FROM bg JOIN ep USING (capture_id) WHERE ep.lbw IS NOT NULL),
md AS (
  SELECT capture_id, stream, lbw, 'l' AS k, seqlength AS v FROM bl UNION ALL
  SELECT capture_id, stream, lbw, 'gin', gin_us FROM bl UNION ALL
  SELECT capture_id, stream, lbw, 'gack', gack_us FROM bl
),
cnt AS (SELECT capture_id, stream, lbw, k, v, COUNT(*) AS c FROM md GROUP BY ALL),
best AS (SELECT capture_id, stream, lbw, k, FIRST(v ORDER BY c DESC, v) AS v FROM cnt GROUP BY ALL),
mo AS (
  SELECT capture_id, stream, lbw, CAST(MAX(CASE WHEN k = 'l' THEN v END) AS DOUBLE) AS l_mode,
    CAST(MAX(CASE WHEN k = 'gin' THEN v END) AS DOUBLE) AS gin_mode, CAST(MAX(CASE WHEN k = 'gack' THEN v END) AS DOUBLE) AS gack_mode
  FROM best GROUP BY ALL
),
me AS (
  SELECT capture_id, stream, quantile_cont(seqlength, 0.5) AS l_median, quantile_cont(gin_us, 0.5) AS gin_median,
    quantile_cont(gack_us, 0.5) AS gack_median FROM bl GROUP BY ALL
)
SELECT mo.capture_id, mo.stream, lbw, l_mode, gin_mode, gack_mode, l_median, gin_median, gack_median FROM mo JOIN me USING (capture_id, stream)
