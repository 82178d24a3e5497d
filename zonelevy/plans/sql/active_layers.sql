-- The layers that enter the roll.
SELECT unnest(['bid', 'comfac', 'commercial', 'active_trans', 'stormwater', 'transit', 'fire', 'taxdes', 'priv_road'])
    AS layer
