SELECT pid, aan, code AS spatial_code,
       coalesce(max(code) FILTER (code IN ('M010', 'M020', 'M030')) OVER (PARTITION BY aan), code) AS code
FROM layer_taxdes
