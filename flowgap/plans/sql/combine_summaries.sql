-- Earlier summaries (gaps in seconds) with forward summaries of current packets.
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
s AS (
  SELECT capture_id, stream,
    CAST(FIRST(seqlength ORDER BY cl DESC, seqlength) AS DOUBLE) AS l_mode
  FROM (SELECT capture_id, stream, seqlength, COUNT(*) OVER (PARTITION BY capture_id, stream, seqlength) AS cl FROM g)
  GROUP BY capture_id, stream
),
s2 AS (
  SELECT capture_id, stream, CAST(FIRST(gin_us ORDER BY c DESC, gin_us) AS DOUBLE) / 1e6 AS gin_mode
  FROM (SELECT capture_id, stream, gin_us, COUNT(*) OVER (PARTITION BY capture_id, stream, gin_us) AS c FROM g)
  GROUP BY capture_id, stream
),
s3 AS (
  SELECT capture_id, stream, CAST(FIRST(gack_us ORDER BY c DESC, gack_us) AS DOUBLE) / 1e6 AS gack_mode
  FROM (SELECT capture_id, stream, gack_us, COUNT(*) OVER (PARTITION BY capture_id, stream, gack_us) AS c FROM g)
  GROUP BY capture_id, stream
),
med AS (
  SELECT capture_id, stream, quantile_cont(seqlength, 0.5) AS l_median,
    quantile_cont(gin_us, 0.5) / 1e6 AS gin_median, quantile_cont(gack_us, 0.5) / 1e6 AS gack_median
  FROM g GROUP BY capture_id, stream
),
fs AS (
  SELECT s.capture_id, s.stream, ep.experiment, ep.lbw, s.l_mode, s2.gin_mode, s3.gack_mode,
    med.l_median, med.gin_median, med.gack_median, ep.main_flow_bw
  FROM s JOIN s2 USING (capture_id, stream) JOIN s3 USING (capture_id, stream) JOIN med USING (capture_id, stream)
  LEFT JOIN ep USING (capture_id)
),
e AS (SELECT DISTINCT * FROM stream_summaries)
SELECT source_file, filename, CAST(NULL AS BIGINT) AS capture_id, lbw, stream, l_mode,
  CASE WHEN source_file = 'outdata/aggs.csv' THEN gin_mode / 1e6 ELSE gin_mode END,
  CASE WHEN source_file = 'outdata/aggs.csv' THEN gack_mode / 1e6 ELSE gack_mode END,
  l_median,
  CASE WHEN source_file = 'outdata/aggs.csv' THEN gin_median / 1e6 ELSE gin_median END,
  CASE WHEN source_file = 'outdata/aggs.csv' THEN gack_median / 1e6 ELSE gack_median END,
  main_flow_bw
FROM e
UNION ALL
SELECT NULL, replace(experiment, ',', '_'), capture_id, lbw, stream, l_mode, gin_mode, gack_mode, l_median,
  gin_median, gack_median, main_flow_bw
FROM fs
