-- First five Silver quotes per family by quote date, name, maturity, then the other columns.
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
)
SELECT family, CAST(row_number() OVER w AS INTEGER) AS position, CompraManha, VendaManha, PUCompraManha,
       PUVendaManha, PUBaseManha, Data_Vencimento, Data_Base, Tipo, dt_update
FROM silver
WINDOW w AS (PARTITION BY family ORDER BY Data_Base NULLS FIRST, Tipo NULLS FIRST, Data_Vencimento NULLS FIRST,
             CompraManha NULLS FIRST, VendaManha NULLS FIRST, PUCompraManha NULLS FIRST, PUVendaManha NULLS FIRST,
             PUBaseManha NULLS FIRST, dt_update NULLS FIRST)
QUALIFY position <= 5
