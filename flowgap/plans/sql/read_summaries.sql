-- Summary rows as stored (the CSV tree is written from them).
WITH s AS (SELECT * FROM stream_summaries)
SELECT source_file, filename, lbw, stream, l_mode, gin_mode, gack_mode, l_median, gin_median, gack_median, main_flow_bw FROM s
