SELECT category, member_count,
       lead(member_count) OVER w - member_count AS next_diff,
       member_count - lag(member_count) OVER w AS prev_diff
FROM (
    SELECT c.name AS category, CAST(count(m.entity) AS BIGINT) AS member_count
    FROM t_categories c LEFT JOIN t_category_members m ON m.category = c.name
    GROUP BY c.name
)
WINDOW w AS (ORDER BY member_count, category)
ORDER BY member_count, category
