SELECT plan_id, message, pool_slot, uid FROM planned
