-- Messages delivered more than once, with the copy count and whether every copy is identical.
SELECT topic, kafka_partition, msg_offset, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (msg_ts, msg_key, msg_value)) = 1 AS same_value
FROM topic_messages GROUP BY ALL HAVING count(*) > 1
