-- Connections and directions whose sequence numbers wrap (advance below -2^31).
WITH p AS (SELECT DISTINCT * FROM packets),
a AS (
  SELECT capture_id, frame_no, stream, sent, seqnum,
    seqnum - LAG(seqnum) OVER (PARTITION BY capture_id, stream, sent ORDER BY frame_no) AS advance
  FROM p
)
SELECT capture_id, stream, sent, COUNT(*) AS n_wraps, MIN(frame_no) AS first_wrap_frame_no
FROM a WHERE advance < -2147483648 GROUP BY capture_id, stream, sent
