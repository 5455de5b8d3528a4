-- Ranking of both families' Gold rows by mean buy price, NaN first, then name, then row count.
WITH gold AS (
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
), s AS (SELECT * FROM ranked WHERE rn = 1),
agg AS (
  SELECT family, Tipo,
    bool_or((CAST(PUCompraManha AS VARCHAR) LIKE '%nan')) AS nan_c, bool_or((CAST(PUVendaManha AS VARCHAR) LIKE '%nan')) AS nan_v, bool_or((CAST(CompraManha AS VARCHAR) LIKE '%nan')) AS nan_r,
    sum(TRY_CAST(round(PUCompraManha * 100) AS HUGEINT)) AS s_c,
    sum(TRY_CAST(round(PUVendaManha * 100) AS HUGEINT)) AS s_v,
    sum(TRY_CAST(round(CompraManha * 100) AS HUGEINT)) AS s_r,
    count(PUCompraManha) AS n_c, count(PUVendaManha) AS n_v, count(CompraManha) AS n_r,
    round(min(PUCompraManha), 2) AS Min_PUCompra, round(max(PUCompraManha), 2) AS Max_PUCompra,
    CAST(count(*) AS BIGINT) AS Total_Registros
  FROM s GROUP BY family, Tipo
)
SELECT family, Tipo,
  CASE WHEN nan_c THEN 'NaN'::DOUBLE WHEN n_c = 0 THEN NULL
       ELSE sign(s_c) * ((2 * abs(s_c) + n_c) // (2 * n_c)) / 100.0 END::DOUBLE AS Media_PUCompraManha,
  CASE WHEN nan_v THEN 'NaN'::DOUBLE WHEN n_v = 0 THEN NULL
       ELSE sign(s_v) * ((2 * abs(s_v) + n_v) // (2 * n_v)) / 100.0 END::DOUBLE AS Media_PUVendaManha,
  CASE WHEN nan_r THEN 'NaN'::DOUBLE WHEN n_r = 0 THEN NULL
       ELSE sign(s_r) * ((2 * abs(s_r) * 100 + n_r) // (2 * n_r)) / 10000.0 END::DOUBLE AS Media_TaxaCompra,
  Min_PUCompra, Max_PUCompra, Total_Registros
FROM agg
)
SELECT CAST(row_number() OVER (ORDER BY Media_PUCompraManha DESC NULLS LAST, Tipo ASC NULLS LAST,
                                  Total_Registros DESC NULLS LAST) AS INTEGER) AS rank,
       Tipo, Total_Registros, Media_PUCompraManha
FROM gold
