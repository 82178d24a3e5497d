SELECT pid, aan, code FROM all_final_rows WHERE layer = 'active_trans'
