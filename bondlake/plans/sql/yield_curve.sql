-- Rates at standard terms, on the straight line between the nearest maturities on either side.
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
), rates AS (
  SELECT family, Data_Base, Data_Vencimento,
         sum(CAST(round(CompraManha * 100) AS HUGEINT)) AS s, count(*) AS n
  FROM silver
  WHERE Data_Base IS NOT NULL AND Data_Vencimento IS NOT NULL
    AND CompraManha IS NOT NULL AND CAST(CompraManha AS VARCHAR) NOT LIKE '%nan'
    AND ((family = 'pre' AND lower(Tipo) LIKE '%prefixado%' AND lower(Tipo) NOT LIKE '%ipca%')
      OR (family = 'ipca' AND lower(Tipo) LIKE '%ipca%' AND lower(Tipo) NOT LIKE '%prefixado%'))
  GROUP BY ALL
), means AS (
  SELECT *, sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) / 10000.0 AS rate FROM rates
), points AS (
  SELECT CASE family WHEN 'pre' THEN 'fixed' ELSE 'linked' END AS curve, Data_Base, Data_Vencimento AS m,
         CAST(rate AS DOUBLE) AS rate, count(*) OVER (PARTITION BY family, Data_Base) AS n_maturities
  FROM means WHERE Data_Vencimento > Data_Base
), targets AS (
  SELECT DISTINCT curve, Data_Base, n_maturities, t AS term_years, Data_Base + t * 365 AS target
  FROM points, (SELECT unnest([1, 2, 3, 5, 7, 10]) AS t)
), around AS (
  SELECT t.*, max(p.m) FILTER (p.m <= target) AS m0, arg_max(p.rate, p.m) FILTER (p.m <= target) AS r0,
         min(p.m) FILTER (p.m >= target) AS m1, arg_min(p.rate, p.m) FILTER (p.m >= target) AS r1
  FROM targets t JOIN points p USING (curve, Data_Base, n_maturities)
  GROUP BY ALL
)
SELECT curve, Data_Base, CAST(term_years AS INTEGER) AS term_years,
       CASE WHEN m0 = m1 THEN r0 ELSE r0 + (r1 - r0) * (target - m0) / (m1 - m0) END AS rate, n_maturities
FROM around WHERE m0 IS NOT NULL AND m1 IS NOT NULL
