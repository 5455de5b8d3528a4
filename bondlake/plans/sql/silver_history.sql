-- Every valid version of a quote, from its stamp until the stamp of the key's next version.
WITH b AS (
  SELECT CASE topic WHEN 'postgres-cotacoes_ipca' THEN 'ipca' WHEN 'postgres-cotacoes_pre' THEN 'pre' END AS family, *
  FROM bronze_quotes
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY family, Tipo, Data_Vencimento, Data_Base, dt_update
    ORDER BY CompraManha DESC NULLS LAST, VendaManha DESC NULLS LAST,
             PUCompraManha DESC NULLS LAST, PUVendaManha DESC NULLS LAST, PUBaseManha DESC NULLS LAST) AS rn
  FROM b
  WHERE family IS NOT NULL AND PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL AND dt_update IS NOT NULL
)
SELECT family, CompraManha, VendaManha, PUCompraManha, PUVendaManha, PUBaseManha,
       CAST(epoch_ms(Data_Vencimento) AS DATE) AS Data_Vencimento,
       CAST(epoch_ms(Data_Base) AS DATE) AS Data_Base,
       Tipo,
       epoch_ms(dt_update) AS valid_from,
       epoch_ms(lead(dt_update) OVER (PARTITION BY family, Tipo, Data_Vencimento, Data_Base ORDER BY dt_update)) AS valid_to
FROM ranked WHERE rn = 1
