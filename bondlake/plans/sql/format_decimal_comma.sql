-- Prices and rates as two-decimal text with a decimal comma, one row per landed record.
SELECT DISTINCT topic, record_offset,
  replace(CAST(CAST(CASE WHEN (CAST(CompraManha AS VARCHAR) LIKE '%nan') THEN NULL ELSE CompraManha END AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS CompraManha,
  replace(CAST(CAST(CASE WHEN (CAST(VendaManha AS VARCHAR) LIKE '%nan') THEN NULL ELSE VendaManha END AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS VendaManha,
  replace(CAST(CAST(CASE WHEN (CAST(PUCompraManha AS VARCHAR) LIKE '%nan') THEN NULL ELSE PUCompraManha END AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS PUCompraManha,
  replace(CAST(CAST(CASE WHEN (CAST(PUVendaManha AS VARCHAR) LIKE '%nan') THEN NULL ELSE PUVendaManha END AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS PUVendaManha,
  replace(CAST(CAST(CASE WHEN (CAST(PUBaseManha AS VARCHAR) LIKE '%nan') THEN NULL ELSE PUBaseManha END AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS PUBaseManha
FROM bronze_quotes
