-- Quoted weekdays versus weekdays between the first and last Silver quote of each series.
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
), g AS (
  SELECT family, Tipo, Data_Vencimento, min(Data_Base) AS first_day, max(Data_Base) AS last_day,
         CAST(count(DISTINCT Data_Base) FILTER (WHERE isodow(Data_Base) <= 5) AS BIGINT) AS n_quoted
  FROM silver WHERE Data_Base IS NOT NULL GROUP BY ALL
)
SELECT g.*, CAST(w.n AS BIGINT) AS n_weekdays, CAST(w.n - n_quoted AS BIGINT) AS n_missing
FROM g, LATERAL (SELECT count(*) AS n FROM generate_series(g.first_day, g.last_day, INTERVAL 1 DAY) t(d)
                 WHERE isodow(d) <= 5) w
