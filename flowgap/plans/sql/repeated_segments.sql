-- Packets of one connection and direction repeating sequence and ACK numbers.
WITH p AS (SELECT DISTINCT * FROM packets)
SELECT capture_id, stream, sent, seqnum, acknum, COUNT(*) AS n_copies, MIN(frame_no) AS first_frame_no,
  MAX(frame_no) AS last_frame_no, MIN(timestamp_us) AS first_ts_us, MAX(timestamp_us) AS last_ts_us
FROM p GROUP BY capture_id, stream, sent, seqnum, acknum HAVING COUNT(*) >= 2
