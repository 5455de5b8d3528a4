-- Monthly buy prices of each Silver series, and the return since the previous quoted month.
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
), days AS (
  SELECT family, Tipo, Data_Vencimento, Data_Base, max(PUCompraManha) AS price
  FROM silver WHERE Data_Base IS NOT NULL AND CAST(PUCompraManha AS VARCHAR) NOT LIKE '%nan'
  GROUP BY ALL
), months AS (
  SELECT family, Tipo, Data_Vencimento, CAST(date_trunc('month', Data_Base) AS DATE) AS month,
         arg_min(price, Data_Base) AS first_price, arg_max(price, Data_Base) AS last_price,
         min(price) AS low_price, max(price) AS high_price, count(*) AS n_days
  FROM days GROUP BY ALL
), placed AS (
  SELECT *, lag(last_price) OVER (PARTITION BY family, Tipo, Data_Vencimento ORDER BY month) AS before FROM months
)
SELECT * EXCLUDE (before), CASE WHEN before > 0 THEN (last_price / before - 1) * 100 END AS return_pct
FROM placed
