-- Feature table: distinct summary rows, older-layout gaps to seconds, labels, load, flags and ratios.
WITH s AS (SELECT DISTINCT * FROM stream_summaries),
sec AS (
  SELECT source_file, filename, lbw, stream, l_mode,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gin_mode / 1e6 ELSE gin_mode END AS gin_mode,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gack_mode / 1e6 ELSE gack_mode END AS gack_mode,
    l_median,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gin_median / 1e6 ELSE gin_median END AS gin_median,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gack_median / 1e6 ELSE gack_median END AS gack_median,
    main_flow_bw, string_split(filename, '_') AS t
  FROM s
),
lab AS (
  SELECT * EXCLUDE (t, lbw),
    CASE WHEN starts_with(filename, 'dumpfile_')
      THEN CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END
      ELSE lbw END AS lbw,
    CASE WHEN regexp_full_match(CASE WHEN starts_with(filename, 'dumpfile_') THEN t[3] ELSE t[2] END, '[+-]?[0-9]+')
      THEN TRY_CAST(CASE WHEN starts_with(filename, 'dumpfile_') THEN t[3] ELSE t[2] END AS BIGINT) END AS nflow,
    CASE WHEN regexp_full_match(CASE WHEN starts_with(filename, 'dumpfile_') THEN t[4] ELSE t[3] END, '[+-]?[0-9]+')
      THEN TRY_CAST(CASE WHEN starts_with(filename, 'dumpfile_') THEN t[4] ELSE t[3] END AS BIGINT) END AS flowbw
  FROM sec
),
f AS (
  SELECT *, (nflow - 1) * flowbw AS cross_traffic_bw FROM lab
)
SELECT source_file, filename, lbw, stream, l_mode, gin_mode, gack_mode, l_median, gin_median, gack_median,
  main_flow_bw, nflow, flowbw, cross_traffic_bw,
  lbw - cross_traffic_bw AS available_bw,
  main_flow_bw + nflow - flowbw AS overflow,
  main_flow_bw + nflow - flowbw < 0 AS is_overflown,
  CASE WHEN gin_median <> 0 THEN l_median / gin_median END AS l_over_gin,
  CASE WHEN gin_median <> 0 THEN gack_median / gin_median END AS gack_over_gin,
  125 * lbw - 1000 * cross_traffic_bw AS available_bytes_s,
  125 * lbw - 1000 * cross_traffic_bw - 1000 * main_flow_bw AS headroom_bytes_s,
  125 * lbw - 1000 * cross_traffic_bw - 1000 * main_flow_bw < 0 AS is_saturated
FROM f
