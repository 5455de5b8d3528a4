-- Each index day against the one before, over the series that belong on both.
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
), silver AS (
  SELECT family, CompraManha, VendaManha, PUCompraManha, PUVendaManha, PUBaseManha,
         CAST(epoch_ms(Data_Vencimento) AS DATE) AS Data_Vencimento,
         CAST(epoch_ms(Data_Base) AS DATE) AS Data_Base,
         Tipo,
         strftime(epoch_ms(dt_update), '%Y-%m-%d %H:%M:%S') AS dt_update
  FROM ranked WHERE rn = 1
), prices AS (
  SELECT CASE family WHEN 'pre' THEN 'fixed' ELSE 'linked' END AS index_name, Tipo, Data_Vencimento, Data_Base, max(PUCompraManha) AS price
  FROM silver
  WHERE Data_Base IS NOT NULL AND CAST(PUCompraManha AS VARCHAR) NOT LIKE '%nan'
    AND ((family = 'pre' AND lower(Tipo) LIKE '%prefixado%' AND lower(Tipo) NOT LIKE '%ipca%')
      OR (family = 'ipca' AND lower(Tipo) LIKE '%ipca%' AND lower(Tipo) NOT LIKE '%prefixado%'))
  GROUP BY ALL HAVING max(PUCompraManha) > 0
), days AS (
  SELECT index_name, Data_Base, lag(Data_Base) OVER (PARTITION BY index_name ORDER BY Data_Base) AS previous
  FROM (SELECT DISTINCT index_name, Data_Base FROM prices)
), worth AS (
  SELECT d.index_name, d.Data_Base, p.Tipo, p.Data_Vencimento,
         arg_max(price, p.Data_Base) FILTER (p.Data_Base <= d.Data_Base) AS today,
         arg_max(price, p.Data_Base) FILTER (p.Data_Base <= previous) AS yesterday
  FROM days d JOIN prices p USING (index_name)
  GROUP BY ALL HAVING min(p.Data_Base) <= any_value(previous) AND max(p.Data_Base) >= d.Data_Base
), moves AS (
  SELECT index_name, Data_Base, sum(today) / sum(yesterday) AS growth, count(*) AS n_series FROM worth GROUP BY ALL
)
SELECT index_name, Data_Base,
       100 * product(coalesce(growth, 1)) OVER (PARTITION BY index_name ORDER BY Data_Base) AS level, coalesce(n_series, 0) AS n_series
FROM days LEFT JOIN moves USING (index_name, Data_Base)
