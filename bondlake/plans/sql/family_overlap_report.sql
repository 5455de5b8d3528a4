-- Bond names present in both families' Silver, with each family's Silver row count.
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
SELECT Tipo, CAST(count(*) FILTER (WHERE family = 'ipca') AS BIGINT) AS n_ipca,
       CAST(count(*) FILTER (WHERE family = 'pre') AS BIGINT) AS n_pre
FROM silver GROUP BY Tipo
HAVING count(*) FILTER (WHERE family = 'ipca') > 0 AND count(*) FILTER (WHERE family = 'pre') > 0
