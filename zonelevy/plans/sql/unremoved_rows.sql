-- The final rows that no removal names.
SELECT * FROM final_rows ANTI JOIN (FROM manual_lists WHERE list_name = 'removal') USING (pid, code)
