-- The dominant code of each pid in each single-code layer, the retired one included.
WITH tied AS (FROM all_overlays QUALIFY max(area) OVER (PARTITION BY layer, pid) - area <= 0.01)
SELECT layer, pid, code, area FROM tied WHERE layer <> 'priv_road'
QUALIFY row_number() OVER (PARTITION BY layer, pid ORDER BY code NULLS LAST) = 1 AND code IS NOT NULL
