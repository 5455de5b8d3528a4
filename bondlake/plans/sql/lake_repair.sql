-- One record for each key that the lake lacks or holds in an older state; silent changes outrank the lake by 1 ms.
WITH both_sides AS (
  SELECT 'source' AS side, 'postgres-' || source_table AS topic, CompraManha, VendaManha, PUCompraManha, PUVendaManha,
         PUBaseManha, epoch_ms(date_trunc('milliseconds', Data_Vencimento)) AS Data_Vencimento,
         epoch_ms(date_trunc('milliseconds', Data_Base)) AS Data_Base, Tipo,
         epoch_ms(date_trunc('milliseconds', dt_update)) AS dt_update
  FROM source_quotes
  UNION ALL
  SELECT 'lake', topic, CompraManha, VendaManha, PUCompraManha, PUVendaManha,
         PUBaseManha, Data_Vencimento, Data_Base, Tipo, dt_update
  FROM bronze_quotes
), ranked AS (
  SELECT *, CASE topic WHEN 'postgres-cotacoes_ipca' THEN 'ipca' WHEN 'postgres-cotacoes_pre' THEN 'pre' END AS family,
         row_number() OVER (
           PARTITION BY side, topic, Tipo, Data_Vencimento, Data_Base
           ORDER BY dt_update DESC NULLS LAST, CompraManha DESC NULLS LAST, VendaManha DESC NULLS LAST,
                    PUCompraManha DESC NULLS LAST, PUVendaManha DESC NULLS LAST, PUBaseManha DESC NULLS LAST) AS rn
  FROM both_sides WHERE PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL
), s AS (SELECT * FROM ranked WHERE rn = 1 AND side = 'source' AND family IS NOT NULL),
   l AS (SELECT * FROM ranked WHERE rn = 1 AND side = 'lake' AND family IS NOT NULL),
matched AS (
  SELECT coalesce(s.family, l.family) AS family, coalesce(s.Tipo, l.Tipo) AS Tipo,
         coalesce(s.Data_Vencimento, l.Data_Vencimento) AS Data_Vencimento, coalesce(s.Data_Base, l.Data_Base) AS Data_Base,
         CASE WHEN l.side IS NULL THEN 'missing_in_lake'
              WHEN s.side IS NULL THEN 'missing_in_source'
              WHEN s.CompraManha IS NOT DISTINCT FROM l.CompraManha AND s.VendaManha IS NOT DISTINCT FROM l.VendaManha
               AND s.PUCompraManha IS NOT DISTINCT FROM l.PUCompraManha AND s.PUVendaManha IS NOT DISTINCT FROM l.PUVendaManha
               AND s.PUBaseManha IS NOT DISTINCT FROM l.PUBaseManha THEN NULL
              WHEN s.dt_update IS NOT DISTINCT FROM l.dt_update THEN 'untracked'
              WHEN l.dt_update IS NULL OR s.dt_update > l.dt_update THEN 'outdated'
              ELSE 'newer_in_lake' END AS status,
         s.topic, s.CompraManha, s.VendaManha, s.PUCompraManha, s.PUVendaManha, s.PUBaseManha,
         s.dt_update AS source_dt_update, l.dt_update AS lake_dt_update
  FROM s FULL JOIN l ON s.family = l.family AND s.Tipo IS NOT DISTINCT FROM l.Tipo
    AND s.Data_Vencimento IS NOT DISTINCT FROM l.Data_Vencimento AND s.Data_Base IS NOT DISTINCT FROM l.Data_Base
)
SELECT topic, CompraManha, VendaManha, PUCompraManha, PUVendaManha, PUBaseManha, Data_Vencimento, Data_Base, Tipo,
       CASE WHEN status = 'untracked' THEN coalesce(lake_dt_update + 1, 0) ELSE source_dt_update END AS dt_update
FROM matched WHERE status IN ('missing_in_lake', 'outdated', 'untracked')
