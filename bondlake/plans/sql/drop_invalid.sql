-- Bronze rows that carry both the buy and the sell unit price.
SELECT * FROM bronze_quotes WHERE PUCompraManha IS NOT NULL AND PUVendaManha IS NOT NULL
