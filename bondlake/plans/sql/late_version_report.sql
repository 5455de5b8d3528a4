-- Records landed after a newer version of the same key had landed in the same topic.
WITH r AS (
  SELECT DISTINCT topic, record_offset, Tipo, Data_Vencimento, Data_Base, dt_update
  FROM bronze_quotes WHERE dt_update IS NOT NULL
), w AS (
  SELECT *, max(dt_update) OVER (PARTITION BY topic, Tipo, Data_Vencimento, Data_Base ORDER BY record_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_dt_update
  FROM r
)
SELECT * FROM w WHERE newer_dt_update > dt_update
