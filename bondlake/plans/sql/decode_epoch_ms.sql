-- Silver forms of Bronze epoch fields, one row per landed record.
SELECT DISTINCT topic, record_offset,
  CAST(epoch_ms(Data_Vencimento) AS DATE) AS Data_Vencimento,
  CAST(epoch_ms(Data_Base) AS DATE) AS Data_Base,
  strftime(epoch_ms(dt_update), '%Y-%m-%d %H:%M:%S') AS dt_update
FROM bronze_quotes
