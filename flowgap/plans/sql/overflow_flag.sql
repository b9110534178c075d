-- Overflow as written, headroom and saturation per label and main-flow rate.
WITH u AS (SELECT DISTINCT filename, lbw, main_flow_bw FROM stream_summaries),
t0 AS (SELECT *, string_split(filename, '_') AS t, starts_with(filename, 'dumpfile_') AS older FROM u),
lab AS (
  SELECT filename, main_flow_bw,
    CASE WHEN older THEN CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END ELSE lbw END AS lbw,
    CASE WHEN regexp_full_match(CASE WHEN older THEN t[3] ELSE t[2] END, '[+-]?[0-9]+')
      THEN TRY_CAST(CASE WHEN older THEN t[3] ELSE t[2] END AS BIGINT) END AS nflow,
    CASE WHEN regexp_full_match(CASE WHEN older THEN t[4] ELSE t[3] END, '[+-]?[0-9]+')
      THEN TRY_CAST(CASE WHEN older THEN t[4] ELSE t[3] END AS BIGINT) END AS flowbw
  FROM t0
)
SELECT DISTINCT filename, lbw, main_flow_bw, main_flow_bw + nflow - flowbw AS overflow,
  main_flow_bw + nflow - flowbw < 0 AS is_overflown,
  125 * lbw - 1000 * (nflow - 1) * flowbw - 1000 * main_flow_bw AS headroom_bytes_s,
  125 * lbw - 1000 * (nflow - 1) * flowbw - 1000 * main_flow_bw < 0 AS is_saturated
FROM lab
