WITH winners AS (
    FROM account_edits QUALIFY row_number() OVER (PARTITION BY pid, aan ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT coalesce(a.pid, w.pid) AS pid, coalesce(a.aan, w.aan) AS aan,
       if(w.op IS NULL, a.tax_confirm, w.tax_confirm) AS tax_confirm, a.tax_no
FROM accounts a FULL JOIN winners w ON a.pid = w.pid AND a.aan IS NOT DISTINCT FROM w.aan
WHERE w.op IS DISTINCT FROM 'delete'
