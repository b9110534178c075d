-- Distinct packets without addresses.
WITH p AS (SELECT DISTINCT * FROM packets)
SELECT capture_id, frame_no, timestamp_us, stream, sent, seqnum, ack, acknum, src_port, dst_port FROM p
