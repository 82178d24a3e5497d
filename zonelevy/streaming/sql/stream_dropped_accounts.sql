WITH dropped AS (
    SELECT aan, string_agg(DISTINCT code, ', ' ORDER BY code) AS old_codes,
           (SELECT count(DISTINCT pid) FROM merge_account_edits m WHERE trim(m.aan, ' ') = t.aan) AS n_current_pids
    FROM layer_taxdes t ANTI JOIN designations_on_live_links USING (aan) GROUP BY aan
)
SELECT *, if(n_current_pids = 0, 'UNLINKED', 'MOVED_TO_UNASSIGNED') AS reason FROM dropped
