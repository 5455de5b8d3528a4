-- Every purchase with its sale on the first quoted day at least the holding period later.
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
  SELECT family, Tipo, Data_Vencimento, Data_Base, PUCompraManha AS paid, PUVendaManha AS sale
  FROM silver
  WHERE Data_Base IS NOT NULL AND PUCompraManha > 0 AND PUVendaManha > 0
    AND CAST(PUCompraManha AS VARCHAR) NOT LIKE '%nan' AND CAST(PUVendaManha AS VARCHAR) NOT LIKE '%nan'
  QUALIFY row_number() OVER (PARTITION BY family, Tipo, Data_Vencimento, Data_Base ORDER BY PUCompraManha DESC, PUVendaManha DESC) = 1
), trades AS (
  SELECT b.family, b.Tipo, b.Data_Vencimento, h AS holding_days, b.Data_Base, b.paid, arg_min(s.sale, s.Data_Base) AS sold
  FROM days b CROSS JOIN (SELECT unnest([30, 180, 365, 1095]) AS h)
  JOIN days s ON b.family = s.family AND b.Tipo IS NOT DISTINCT FROM s.Tipo
    AND b.Data_Vencimento IS NOT DISTINCT FROM s.Data_Vencimento AND s.Data_Base >= b.Data_Base + h
  GROUP BY ALL
)
SELECT family, Tipo, Data_Vencimento, CAST(holding_days AS INTEGER) AS holding_days, count(*) AS n_purchases,
       count(*) FILTER (sold < paid) / count(*) AS loss_share,
       min((sold / paid - 1) * 100) AS worst_pct, median((sold / paid - 1) * 100) AS median_pct, max((sold / paid - 1) * 100) AS best_pct
FROM trades GROUP BY ALL
