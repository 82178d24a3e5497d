SELECT code, pid, frequency, area FROM all_overlays SEMI JOIN road_codes USING (code) WHERE layer = 'priv_road'
