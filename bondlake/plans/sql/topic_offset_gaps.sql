-- Runs of offsets missing between each topic partition's smallest and largest offset.
WITH o AS (SELECT DISTINCT topic, kafka_partition, msg_offset FROM topic_messages),
n AS (SELECT *, lead(msg_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS nxt FROM o)
SELECT topic, kafka_partition, msg_offset + 1 AS gap_start, nxt - 1 AS gap_end,
       CAST(nxt - msg_offset - 1 AS BIGINT) AS n_missing
FROM n WHERE nxt > msg_offset + 1
