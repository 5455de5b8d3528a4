-- Per family and business key: rows, invalid rows, distinct rows, newest valid stamp and kept price.
WITH b AS (SELECT CASE topic WHEN 'postgres-cotacoes_ipca' THEN 'ipca' WHEN 'postgres-cotacoes_pre' THEN 'pre' END AS family, * FROM bronze_quotes),
valid AS (
  SELECT * FROM b WHERE family IS NOT NULL AND PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY family, Tipo, Data_Vencimento, Data_Base
    ORDER BY dt_update DESC NULLS LAST, CompraManha DESC NULLS LAST, VendaManha DESC NULLS LAST,
             PUCompraManha DESC NULLS LAST, PUVendaManha DESC NULLS LAST, PUBaseManha DESC NULLS LAST) = 1
), agg AS (
  SELECT family, Tipo, Data_Vencimento, Data_Base,
    CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(*) FILTER (WHERE PUCompraManha IS NULL OR PUVendaManha IS NULL) AS BIGINT) AS n_invalid,
    CAST(count(DISTINCT (CompraManha, VendaManha, PUCompraManha, PUVendaManha, PUBaseManha, Data_Vencimento, Data_Base, Tipo, dt_update)) AS BIGINT) AS n_distinct,
    max(dt_update) FILTER (WHERE PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL) AS max_dt_update
  FROM b WHERE family IS NOT NULL GROUP BY ALL
)
SELECT a.*, v.PUCompraManha AS kept_PUCompraManha
FROM agg a LEFT JOIN valid v
  ON a.family = v.family AND a.Tipo IS NOT DISTINCT FROM v.Tipo
 AND a.Data_Vencimento IS NOT DISTINCT FROM v.Data_Vencimento AND a.Data_Base IS NOT DISTINCT FROM v.Data_Base
