-- The final tables if only the account feed were applied.
-- replace accounts by merge_account_edits
SELECT * FROM final_rows
