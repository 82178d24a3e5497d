-- replace scenes by zone_pair_scenes
SELECT scene[1] AS zone_a, scene[2] AS zone_b, layer, code_a, code_b,
       coalesce(code_a = code_b, false) OR trim(concat(code_a, code_b), ' ') = '' AS same_code, area AS overlap_area
FROM scene_overlaps JOIN zone_pairs USING (scene) WHERE area >= 0.01
