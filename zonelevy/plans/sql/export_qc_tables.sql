SELECT layer, point_id, code, f.aan, x, y
FROM account_points p JOIN (SELECT DISTINCT layer, aan, code FROM final_rows) f ON f.aan = trim(p.aan, ' ')
WHERE f.aan <> ''
