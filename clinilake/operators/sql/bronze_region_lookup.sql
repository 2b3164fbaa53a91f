SELECT region_id, region_name, state, timezone, network_tier FROM region_lookup
