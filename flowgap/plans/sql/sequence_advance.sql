-- Sequence advance per connection and direction in file order.
WITH p AS (SELECT DISTINCT * FROM packets),
a AS (
  SELECT capture_id, frame_no, stream, sent, seqnum,
    seqnum - LAG(seqnum) OVER (PARTITION BY capture_id, stream, sent ORDER BY frame_no) AS advance
  FROM p
)
SELECT * FROM a
