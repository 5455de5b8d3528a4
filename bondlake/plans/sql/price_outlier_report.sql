-- Silver quotes whose buy price is more than 20% away from the median of the five quotes before and after.
WITH silver AS (
WITH b AS (
  SELECT CASE topic WHEN 'postgres-cotacoes_ipca' THEN 'ipca' WHEN 'postgres-cotacoes_pre' THEN 'pre' END AS family, *
  FROM bronze_quotes
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY family, Tipo, Data_Vencimento, Data_Base
    ORDER BY dt_update DESC NULLS LAST, CompraManha DESC NULLS LAST, VendaManha DESC NULLS LAST,
             PUCompraManha DESC NULLS LAST, PUVendaManha DESC NULLS LAST, PUBaseManha DESC NULLS LAST) AS rn
  FROM b
  WHERE family IS NOT NULL AND PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL
)
SELECT family, CompraManha, VendaManha, PUCompraManha, PUVendaManha, PUBaseManha,
       CAST(epoch_ms(Data_Vencimento) AS DATE) AS Data_Vencimento,
       CAST(epoch_ms(Data_Base) AS DATE) AS Data_Base,
       Tipo,
       strftime(epoch_ms(dt_update), '%Y-%m-%d %H:%M:%S') AS dt_update
FROM ranked WHERE rn = 1
), p AS (
  SELECT *, median(PUCompraManha) OVER (
      PARTITION BY family, Tipo, Data_Vencimento
      ORDER BY Data_Base ASC NULLS FIRST, dt_update ASC NULLS FIRST, PUCompraManha ASC NULLS FIRST
      ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS median_neighbours
  FROM silver
  WHERE PUCompraManha IS NOT NULL AND NOT (CAST(PUCompraManha AS VARCHAR) LIKE '%nan')
)
SELECT family, Tipo, Data_Vencimento, Data_Base, PUCompraManha, CAST(median_neighbours AS DOUBLE) AS median_neighbours,
       round((PUCompraManha - median_neighbours) / abs(median_neighbours), 6) AS deviation
FROM p
WHERE median_neighbours IS NOT NULL AND median_neighbours <> 0
  AND abs((PUCompraManha - median_neighbours) / abs(median_neighbours)) > 0.2
