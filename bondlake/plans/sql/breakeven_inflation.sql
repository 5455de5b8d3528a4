-- Each fixed-rate maturity of a day against the linked maturity fewest days away, the earlier on a tie.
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
), paired AS (
  SELECT f.Data_Base, f.Data_Vencimento, CAST(f.rate AS DOUBLE) AS fixed_rate,
         l.Data_Vencimento AS linked_maturity, CAST(l.rate AS DOUBLE) AS linked_rate,
         CAST(l.Data_Vencimento - f.Data_Vencimento AS INTEGER) AS gap_days,
         row_number() OVER (PARTITION BY f.Data_Base, f.Data_Vencimento
                            ORDER BY abs(l.Data_Vencimento - f.Data_Vencimento), l.Data_Vencimento) AS k
  FROM means f JOIN means l ON f.family = 'pre' AND l.family = 'ipca' AND f.Data_Base = l.Data_Base
)
SELECT * EXCLUDE (k),
       CASE WHEN linked_rate <> -100 THEN ((1 + fixed_rate / 100) / (1 + linked_rate / 100) - 1) * 100 END AS breakeven
FROM paired WHERE k = 1
