WITH p AS (SELECT DISTINCT * FROM packets),
marked AS (
    SELECT *, timestamp_us - lag(timestamp_us) OVER w AS pause
    FROM p WINDOW w AS (PARTITION BY capture_id, stream, sent ORDER BY timestamp_us, frame_no)
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1000000) OVER w AS train
    FROM marked WINDOW w AS (PARTITION BY capture_id, stream, sent ORDER BY timestamp_us, frame_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
spans AS (
    SELECT capture_id, stream, sent, train, min(timestamp_us) AS first_ts_us, max(timestamp_us) AS last_ts_us
    FROM numbered GROUP BY ALL
),
segments AS (
    SELECT capture_id, stream, sent, train, seqnum, min(timestamp_us) AS ts
    FROM numbered GROUP BY ALL HAVING count(*) = 1
),
answered AS (
    SELECT s.capture_id, s.stream, s.sent, s.train, s.seqnum, min(a.timestamp_us) - any_value(s.ts) AS rtt
    FROM segments s JOIN p a
      ON a.capture_id = s.capture_id AND a.stream = s.stream AND a.sent <> s.sent AND a.ack
     AND a.timestamp_us >= s.ts AND (a.acknum - s.seqnum + 4294967296) % 4294967296 BETWEEN 1 AND 2147483647
    GROUP BY ALL
)
SELECT capture_id, stream, sent, first_ts_us, last_ts_us, count(*) AS n_answered, min(rtt) AS min_rtt_us,
       median(rtt) AS median_rtt_us, max(rtt) AS max_rtt_us
FROM answered JOIN spans USING (capture_id, stream, sent, train)
GROUP BY ALL
