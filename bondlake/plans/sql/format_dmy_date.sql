-- Key dates as zero-padded day/month/year text, one row per landed record.
SELECT DISTINCT topic, record_offset,
  strftime(CAST(epoch_ms(Data_Vencimento) AS DATE), '%d/%m/%Y') AS Data_Vencimento,
  strftime(CAST(epoch_ms(Data_Base) AS DATE), '%d/%m/%Y') AS Data_Base
FROM bronze_quotes
