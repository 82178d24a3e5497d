WITH earlier AS (
    SELECT layer, aan, string_agg(DISTINCT code, ', ' ORDER BY code) AS old_codes FROM final_rows GROUP BY ALL
),
later AS (
    SELECT layer, aan, string_agg(DISTINCT code, ', ' ORDER BY code) AS new_codes FROM next_seasons_rows GROUP BY ALL
)
SELECT layer, aan,
       CASE WHEN new_codes IS NULL THEN 'DROPPED' WHEN old_codes IS NULL THEN 'ADDED' ELSE 'RECODED' END AS change,
       old_codes, new_codes
FROM earlier FULL JOIN later USING (layer, aan) WHERE aan <> '' AND old_codes IS DISTINCT FROM new_codes
