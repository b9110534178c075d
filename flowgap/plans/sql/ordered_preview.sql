-- First 20 distinct packets in connection and time order.
WITH p AS (SELECT DISTINCT * FROM packets)
SELECT capture_id, stream, timestamp_us, frame_no, sent, seqnum, acknum FROM p
ORDER BY capture_id, stream, timestamp_us, frame_no LIMIT 20
