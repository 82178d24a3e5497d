WITH levies AS (
    SELECT pid, aan, code FROM season_roll
    UNION ALL
    SELECT pid, aan, code FROM apply_additions WHERE outcome = 'ADDED'
)
SELECT * FROM levies QUALIFY NOT (code = 'M050' AND bool_or(code = 'M052') OVER (PARTITION BY aan))
