-- Unit conversions on the feature table.
WITH s AS (SELECT DISTINCT * FROM stream_summaries),
sec AS (
  SELECT source_file, filename, lbw, stream, l_mode,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gin_mode / 1e6 ELSE gin_mode END AS gin_mode,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gack_mode / 1e6 ELSE gack_mode END AS gack_mode,
    l_median,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gin_median / 1e6 ELSE gin_median END AS gin_median,
    CASE WHEN source_file = 'outdata/aggs.csv' THEN gack_median / 1e6 ELSE gack_median END AS gack_median,
    main_flow_bw, string_split(filename, '_') AS t, starts_with(filename, 'dumpfile_') AS older
  FROM s
),
lab AS (
  SELECT * EXCLUDE (t, lbw, older),
    CASE WHEN older THEN CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END ELSE lbw END AS lbw,
    CASE WHEN regexp_full_match(CASE WHEN older THEN t[3] ELSE t[2] END, '[+-]?[0-9]+')
      THEN TRY_CAST(CASE WHEN older THEN t[3] ELSE t[2] END AS BIGINT) END AS nflow,
    CASE WHEN regexp_full_match(CASE WHEN older THEN t[4] ELSE t[3] END, '[+-]?[0-9]+')
      THEN TRY_CAST(CASE WHEN older THEN t[4] ELSE t[3] END AS BIGINT) END AS flowbw
  FROM sec
),
f AS (
  SELECT *, (nflow - 1) * flowbw AS cross_traffic_bw, 125 * lbw - 1000 * (nflow - 1) * flowbw AS available_bytes_s,
    CASE WHEN gin_median <> 0 THEN l_median / gin_median END AS l_over_gin,
    CASE WHEN gin_median <> 0 THEN gack_median / gin_median END AS gack_over_gin
  FROM lab
)
SELECT source_file, filename, lbw, stream, 8 * l_median AS l_median_bits, l_median / 1024 AS l_median_kbytes,
  8 * flowbw AS flowbw_kbit_s, 8 * main_flow_bw AS main_flow_bw_kbit_s, 8 * cross_traffic_bw AS cross_traffic_kbit_s,
  lbw - 8 * cross_traffic_bw AS available_kbit_s
FROM f
