-- The newest quote per catalogued bond and day; names match without case and outer spaces.
WITH linked AS (
  SELECT q.* EXCLUDE (Data_Base), CAST(epoch_ms(q.Data_Base) AS DATE) AS Data_Base,
         (SELECT min(i.instrument_id) FROM instruments i
          WHERE lower(trim(i.Tipo)) = lower(trim(q.Tipo))
            AND CAST(i.Data_Vencimento AS DATE) = CAST(epoch_ms(q.Data_Vencimento) AS DATE)) AS instrument_id
  FROM bronze_quotes q
  WHERE topic IN ('postgres-cotacoes_ipca', 'postgres-cotacoes_pre')
    AND PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL AND q.Data_Base IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY instrument_id, Data_Base
    ORDER BY dt_update DESC NULLS LAST, CompraManha DESC NULLS LAST, VendaManha DESC NULLS LAST,
             PUCompraManha DESC NULLS LAST, PUVendaManha DESC NULLS LAST, PUBaseManha DESC NULLS LAST) AS rn
  FROM linked WHERE instrument_id IS NOT NULL
)
SELECT instrument_id, Data_Base, CompraManha, VendaManha, PUCompraManha, PUVendaManha, PUBaseManha, dt_update
FROM ranked WHERE rn = 1
