SELECT id, name FROM t_entities
