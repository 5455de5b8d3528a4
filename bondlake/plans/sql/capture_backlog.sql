-- Per source table: latest stored mark, rows waiting above it, rows never capturable, newest stamp, mark regressions.
WITH m AS (
  SELECT source_table, mark_ts FROM capture_marks
  QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY saved_at DESC, mark_ts DESC) = 1
), reg AS (
  SELECT source_table, count(*) FILTER (WHERE mark_ts < prev) AS mark_regressions
  FROM (SELECT source_table, mark_ts, lag(mark_ts) OVER (PARTITION BY source_table ORDER BY saved_at, mark_ts) AS prev
        FROM capture_marks) GROUP BY ALL
), t AS (SELECT source_table FROM source_quotes UNION SELECT source_table FROM capture_marks),
c AS (
  SELECT q.source_table,
    count(*) FILTER (WHERE q.dt_update IS NOT NULL AND (m.mark_ts IS NULL OR q.dt_update > m.mark_ts)) AS pending_rows,
    count(*) FILTER (WHERE q.dt_update IS NULL) AS uncapturable_rows,
    max(q.dt_update) AS max_dt_update
  FROM source_quotes q LEFT JOIN m USING (source_table) GROUP BY ALL
)
SELECT t.source_table, m.mark_ts, CAST(coalesce(c.pending_rows, 0) AS BIGINT) AS pending_rows,
       CAST(coalesce(c.uncapturable_rows, 0) AS BIGINT) AS uncapturable_rows, c.max_dt_update,
       CAST(coalesce(reg.mark_regressions, 0) AS BIGINT) AS mark_regressions
FROM t LEFT JOIN m USING (source_table) LEFT JOIN c USING (source_table) LEFT JOIN reg USING (source_table)
