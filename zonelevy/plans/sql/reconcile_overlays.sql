SELECT * FROM compared_roads WHERE only_old OR only_new OR frequency_differs OR area_differs
