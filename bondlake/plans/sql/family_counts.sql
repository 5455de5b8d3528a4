-- Bronze row counts overall and per family topic, with case-sensitive name-prefix counts.
WITH scopes(scope, topic) AS (VALUES ('all', NULL), ('ipca', 'postgres-cotacoes_ipca'), ('pre', 'postgres-cotacoes_pre'))
SELECT s.scope,
  CAST(count(b.topic) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE starts_with(b.Tipo, 'Título IPCA')) AS BIGINT) AS n_prefix_ipca,
  CAST(count(*) FILTER (WHERE starts_with(b.Tipo, 'Título Prefixado')) AS BIGINT) AS n_prefix_prefixado
FROM scopes s LEFT JOIN bronze_quotes b ON s.topic IS NULL OR b.topic = s.topic
GROUP BY s.scope
