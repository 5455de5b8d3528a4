-- Running bonds on the latest quoted day, with the price moves since three earlier quotes.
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
), lasts AS (
  SELECT family, Tipo, Data_Vencimento, max(Data_Base) AS last_day
  FROM days WHERE Data_Vencimento > (SELECT max(Data_Base) FROM days)
  GROUP BY ALL
), board AS (
  SELECT l.*, arg_max(price, Data_Base) AS price,
         arg_max(price, Data_Base) FILTER (Data_Base < last_day) AS p1,
         arg_max(price, Data_Base) FILTER (Data_Base <= last_day - 30) AS p30,
         arg_max(price, Data_Base) FILTER (Data_Base <= last_day - 365) AS p365,
         min(price) FILTER (Data_Base >= last_day - 364) AS low_365d,
         max(price) FILTER (Data_Base >= last_day - 364) AS high_365d
  FROM lasts l JOIN days d ON l.family = d.family AND l.Tipo IS NOT DISTINCT FROM d.Tipo AND l.Data_Vencimento = d.Data_Vencimento
  GROUP BY ALL
)
SELECT family, Tipo, Data_Vencimento, last_day,
       (SELECT s.CompraManha FROM silver s
        WHERE s.family = b.family AND s.Tipo IS NOT DISTINCT FROM b.Tipo AND s.Data_Vencimento = b.Data_Vencimento
          AND s.Data_Base = b.last_day AND s.PUCompraManha = b.price
        ORDER BY s.CompraManha DESC NULLS LAST LIMIT 1) AS rate,
       price,
       CASE WHEN p1 > 0 THEN (price / p1 - 1) * 100 END AS change_prev_pct,
       CASE WHEN p30 > 0 THEN (price / p30 - 1) * 100 END AS change_30d_pct,
       CASE WHEN p365 > 0 THEN (price / p365 - 1) * 100 END AS change_365d_pct,
       low_365d, high_365d
FROM board b
