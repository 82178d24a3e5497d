-- The tax designation of a rerun with the account feed applied.
-- replace accounts by merge_account_edits
SELECT * FROM layer_taxdes
