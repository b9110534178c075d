-- Distinct packets, with empty addresses and their ports as null.
WITH p AS (SELECT DISTINCT * FROM packets)
SELECT capture_id, ROW_NUMBER() OVER (PARTITION BY capture_id ORDER BY frame_no) - 1 AS frame_no,
  timestamp_us, stream, sent, seqnum, ack, acknum,
  NULLIF(src, '') AS src, NULLIF(dst, '') AS dst,
  CASE WHEN NULLIF(src, '') IS NOT NULL THEN COALESCE(src_port, 0) END AS src_port,
  CASE WHEN NULLIF(dst, '') IS NOT NULL THEN COALESCE(dst_port, 0) END AS dst_port
FROM p
