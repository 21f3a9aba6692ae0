SELECT id, name FROM t_categories
