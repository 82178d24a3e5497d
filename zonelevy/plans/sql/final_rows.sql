-- The final tables of the active layers.
SELECT * FROM all_final_rows SEMI JOIN active_layers USING (layer)
