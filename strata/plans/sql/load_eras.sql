SELECT id, name FROM t_eras
