-- One poll per source table: rows stamped after the latest stored mark, up to the table's newest stamp.
WITH m AS (
  SELECT source_table, mark_ts FROM capture_marks
  QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY saved_at DESC, mark_ts DESC) = 1
), h AS (SELECT source_table, max(dt_update) AS high FROM source_quotes GROUP BY source_table)
SELECT q.source_table, q.CompraManha, q.VendaManha, q.PUCompraManha, q.PUVendaManha, q.PUBaseManha,
       q.Data_Vencimento, q.Data_Base, q.Tipo, q.dt_update
FROM source_quotes q JOIN h ON q.source_table = h.source_table LEFT JOIN m ON q.source_table = m.source_table
WHERE q.dt_update <= h.high AND (m.mark_ts IS NULL OR q.dt_update > m.mark_ts)
