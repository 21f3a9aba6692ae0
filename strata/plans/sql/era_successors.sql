SELECT era_id, next_era_id FROM successors
