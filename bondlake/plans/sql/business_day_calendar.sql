-- Each instrument with the 60 latest weekdays up to 2026-06-10, day_index 1 the latest.
WITH d AS (
  SELECT CAST(d AS DATE) AS Data_Base
  FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-06-10', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
), k AS (
  SELECT Data_Base, CAST(row_number() OVER (ORDER BY Data_Base DESC) AS INTEGER) AS day_index FROM d
  QUALIFY day_index <= 60
)
SELECT i.instrument_id, k.Data_Base, k.day_index FROM instruments i CROSS JOIN k
