-- Reference unit price from the reference rate, clamped to [180, 4200]; a null rate gives null.
WITH p AS (
  SELECT instrument_id,
    CASE WHEN TaxaReferencia IS NULL THEN NULL ELSE least(greatest(
      CASE WHEN starts_with(Tipo, 'Título Prefixado')
           THEN 100000.0 / pow(1 + TaxaReferencia / 100, greatest(1, year(Data_Vencimento) - 2026))
           ELSE 1000.0 * (1 - TaxaReferencia / 100 / 12) END, 180.0), 4200.0) END AS pu_ref
  FROM instruments
)
SELECT instrument_id, CAST(pu_ref AS DOUBLE) AS pu_ref, CAST(pu_ref AS DOUBLE) AS pu_base FROM p
