SELECT * FROM all_overlays SEMI JOIN active_layers USING (layer)
