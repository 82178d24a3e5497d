WITH facts AS (
    SELECT *, coalesce(isfinite(x) AND isfinite(y), false) AS located,
           coalesce(installed_on <= DATE '2025-08-11', true) AND coalesce(retired_on > DATE '2025-08-11', true) AS was,
           coalesce(installed_on <= DATE '2026-07-06', true) AND coalesce(retired_on > DATE '2026-07-06', true) AS now
    FROM hydrants
)
SELECT hydrant_id,
       if(was, if(now, 'UNCHANGED', 'RETIRED'), if(now, 'ADDED', 'OUT_OF_SERVICE')) AS change,
       coalesce(fire_flag IN ('Y', 'N'), false) AS flag_ok, located,
       if(located, count(*) OVER (PARTITION BY x, y) - 1, 0) AS n_same_spot
FROM facts
