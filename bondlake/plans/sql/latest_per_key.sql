-- Newest Bronze row per family and business key, valid or not.
WITH b AS (SELECT CASE topic WHEN 'postgres-cotacoes_ipca' THEN 'ipca' WHEN 'postgres-cotacoes_pre' THEN 'pre' END AS family, * FROM bronze_quotes)
SELECT family, CompraManha, VendaManha, PUCompraManha, PUVendaManha, PUBaseManha, Data_Vencimento, Data_Base, Tipo, dt_update
FROM b WHERE family IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY family, Tipo, Data_Vencimento, Data_Base
  ORDER BY dt_update DESC NULLS LAST, CompraManha DESC NULLS LAST, VendaManha DESC NULLS LAST,
           PUCompraManha DESC NULLS LAST, PUVendaManha DESC NULLS LAST, PUBaseManha DESC NULLS LAST) = 1
