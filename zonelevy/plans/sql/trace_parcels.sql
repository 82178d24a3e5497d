WITH units AS (SELECT pid, related_pid FROM relations WHERE rel_name = 'CONDO COMMON PARCEL'),
passed AS (SELECT pid, layer, code, related_pid FROM dominant_zone JOIN units USING (pid)),
seen AS (
    SELECT pid, 0 AS stage, area FROM measured_parcels
    UNION ALL BY NAME SELECT pid, 1 AS stage, layer, code, area FROM overlay_all_layers
    UNION ALL BY NAME SELECT *, 2 AS stage FROM assignments
    UNION ALL BY NAME SELECT pid, 3 AS stage, aan FROM accounts
    UNION ALL BY NAME SELECT pid, 4 AS stage, layer, code, trim(aan, ' ') AS aan
        FROM assignments JOIN accounts USING (pid) WHERE trim(aan, ' ') <> '' OR layer = 'priv_road' AND aan IS NOT NULL
    UNION ALL BY NAME SELECT *, 5 AS stage FROM units
    UNION ALL BY NAME SELECT *, 6 AS stage FROM passed
    UNION ALL BY NAME SELECT p.*, 7 AS stage, trim(aan, ' ') AS aan
        FROM passed p JOIN accounts a ON a.pid = p.related_pid WHERE trim(aan, ' ') <> ''
    UNION ALL BY NAME SELECT *, 8 AS stage FROM final_rows
    UNION ALL BY NAME SELECT pid, 9 AS stage, code, aan FROM season_roll
    UNION ALL BY NAME SELECT *, 10 AS stage FROM apply_removals
)
SELECT pid, stage AS checkpoint, layer, code, aan, related_pid, area
FROM seen SEMI JOIN (FROM manual_lists WHERE list_name = 'trace') USING (pid)
