-- Per newly linked pid, the largest record of its first account: the ranking that the delay model has to beat.
WITH first_links AS (
    SELECT pid, aan FROM account_edits WHERE op <> 'delete' AND trim(aan, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY pid ORDER BY edited_at, edit_id) = 1
),
holdings AS (SELECT aan, max(area) AS area FROM accounts JOIN measured_parcels USING (pid) GROUP BY aan)
SELECT pid, coalesce(area, 0) AS largest_area FROM first_links LEFT JOIN holdings USING (aan)
