-- Sent packets with no received packet acknowledging beyond them.
WITH p AS (SELECT DISTINCT * FROM packets)
SELECT s.capture_id, s.frame_no, s.stream, s.timestamp_us, s.seqnum FROM p s
WHERE s.sent AND NOT EXISTS (
  SELECT 1 FROM p a WHERE a.capture_id = s.capture_id AND a.stream = s.stream AND NOT a.sent AND a.acknum > s.seqnum)
