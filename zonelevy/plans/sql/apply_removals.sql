SELECT pid, aan, code FROM final_rows SEMI JOIN (FROM manual_lists WHERE list_name = 'removal') USING (pid, code)
