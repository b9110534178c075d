-- Per capture: rows, copies, late rows, rows without endpoints, failed checks, summaries.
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
seg2 AS (
  SELECT DISTINCT capture_id, stream, timestamp_us, seqnum, sent FROM p
  WHERE (CASE WHEN sent THEN dst_port ELSE src_port END) = 1024
),
m2 AS (
  SELECT s.capture_id, s.stream, s.timestamp_us, s.seqnum, s.sent, MIN(a.timestamp_us) AS ack_ts_us
  FROM seg2 s JOIN p a ON a.capture_id = s.capture_id AND a.stream = s.stream AND a.sent <> s.sent AND s.seqnum < a.acknum
  GROUP BY ALL
),
g0 AS (
  SELECT *, LEAD(seqnum) OVER w - seqnum AS sl, LEAD(timestamp_us) OVER w - timestamp_us AS gi,
    LEAD(ack_ts_us) OVER w - ack_ts_us AS ga
  FROM m2 WINDOW w AS (PARTITION BY capture_id, stream ORDER BY timestamp_us, seqnum, sent)
),
summ AS (SELECT capture_id, COUNT(DISTINCT stream) AS n_summarised FROM g0 WHERE sl > 0 AND gi > 0 AND ga > 0 GROUP BY ALL),
chk AS (
  SELECT capture_id, COUNT(*) FILTER (WHERE NOT passed) AS n_failed_check
  FROM (SELECT capture_id, stream, COUNT(*) FILTER (WHERE seqlength < 0) = 0 AS passed FROM bg GROUP BY ALL) GROUP BY ALL
),
late AS (
  SELECT capture_id, COUNT(*) FILTER (WHERE timestamp_us < prev_ts) AS n_late
  FROM (SELECT capture_id, timestamp_us, LAG(timestamp_us) OVER (PARTITION BY capture_id ORDER BY frame_no) AS prev_ts FROM p)
  GROUP BY ALL
),
base AS (
  SELECT capture_id, COUNT(*) AS n_packets, COUNT(*) FILTER (WHERE src IS NULL) AS n_no_endpoints,
    COUNT(DISTINCT stream) AS n_streams
  FROM p GROUP BY ALL
),
rows_ AS (SELECT capture_id, COUNT(*) AS n_rows FROM packets GROUP BY ALL)
SELECT capture_id, n_rows, n_packets, COALESCE(n_late, 0) AS n_late, n_no_endpoints, n_streams,
  COALESCE(n_failed_check, 0) AS n_failed_check, COALESCE(n_summarised, 0) AS n_summarised,
  capture_id IN (SELECT capture_id FROM cf) AS listed
FROM rows_ JOIN base USING (capture_id) LEFT JOIN late USING (capture_id) LEFT JOIN chk USING (capture_id)
  LEFT JOIN summ USING (capture_id)
