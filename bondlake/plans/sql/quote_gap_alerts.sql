-- Weekdays missing between consecutive quote dates of each Silver series, one row per missing day.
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
), d AS (
  SELECT DISTINCT family, Tipo, Data_Vencimento, Data_Base FROM silver WHERE Data_Base IS NOT NULL
), g AS (
  SELECT *, lag(Data_Base) OVER (PARTITION BY family, Tipo, Data_Vencimento ORDER BY Data_Base) AS gap_start FROM d
)
SELECT family, Tipo, Data_Vencimento, gap_start, Data_Base AS gap_end, CAST(x AS DATE) AS missing_day
FROM g, LATERAL generate_series(CAST(gap_start + 1 AS TIMESTAMP), CAST(Data_Base - 1 AS TIMESTAMP), INTERVAL 1 DAY) t(x)
WHERE gap_start IS NOT NULL AND Data_Base - gap_start > 1 AND isodow(x) <= 5
