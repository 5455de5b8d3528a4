-- Per family: raw rows, invalid rows, removed copies and old versions, final Silver rows.
WITH k AS (
  SELECT CASE topic WHEN 'postgres-cotacoes_ipca' THEN 'ipca' WHEN 'postgres-cotacoes_pre' THEN 'pre' END AS family, Tipo, Data_Vencimento, Data_Base, count(*) AS raw,
         count(*) FILTER (WHERE PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL) AS valid
  FROM bronze_quotes GROUP BY ALL
)
SELECT family, CAST(sum(raw) AS BIGINT) AS raw, CAST(sum(raw - valid) AS BIGINT) AS invalid,
       CAST(sum(raw) - sum(raw - valid) - count(*) FILTER (WHERE valid > 0) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE valid > 0) AS BIGINT) AS final
FROM k WHERE family IS NOT NULL GROUP BY family
