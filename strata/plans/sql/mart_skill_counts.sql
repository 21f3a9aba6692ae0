SELECT skill, member_count,
       member_count - lead(member_count) OVER w AS next_diff,
       lag(member_count) OVER w - member_count AS prev_diff
FROM (SELECT skill, CAST(count(entity) AS BIGINT) AS member_count FROM t_skill_members GROUP BY skill)
WINDOW w AS (ORDER BY member_count DESC, skill)
ORDER BY member_count DESC, skill
