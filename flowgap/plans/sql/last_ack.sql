-- The last ACK-flagged packet per connection and ACK number, in file order.
WITH p AS (SELECT DISTINCT * FROM packets),
la AS (
  SELECT capture_id, stream, acknum, MIN(frame_no) AS first_frame_no, MAX(frame_no) AS last_frame_no,
    arg_max(sent, frame_no) AS ack_sent, arg_max(timestamp_us, frame_no) AS ack_ts_us, COUNT(*) AS n_packets
  FROM p WHERE ack GROUP BY capture_id, stream, acknum
)
SELECT * FROM la
