SELECT id, name FROM t_skills
