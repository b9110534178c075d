-- Distinct packets whose remote port is 1024.
WITH p AS (SELECT DISTINCT * FROM packets)
SELECT capture_id, frame_no, timestamp_us, stream, sent, seqnum, ack, acknum,
  CASE WHEN sent THEN dst_port ELSE src_port END AS remote_port
FROM p WHERE (CASE WHEN sent THEN dst_port ELSE src_port END) = 1024
