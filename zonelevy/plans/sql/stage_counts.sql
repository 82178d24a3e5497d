SELECT pid,
       (SELECT count(*) FROM parcels t WHERE t.pid = k.pid) AS n_parcels,
       (SELECT count(*) FROM accounts t WHERE t.pid = k.pid) AS n_accounts,
       (SELECT count(*) FROM overlay_all_layers t WHERE t.pid = k.pid AND layer = 'taxdes') AS n_overlay,
       (SELECT count(*) FROM dominant_zone t WHERE t.pid = k.pid AND layer = 'taxdes') AS n_assigned,
       (SELECT count(*) FROM dominant_zone t JOIN accounts USING (pid)
        WHERE t.pid = k.pid AND layer = 'taxdes' AND trim(aan, ' ') <> '') AS n_direct,
       (SELECT count(*) FROM layer_taxdes t WHERE t.pid = k.pid) AS n_final,
       (SELECT count(*) FROM season_roll t WHERE t.pid = k.pid) AS n_roll
FROM known_pids k
