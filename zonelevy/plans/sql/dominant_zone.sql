SELECT * FROM all_winners SEMI JOIN active_layers USING (layer)
