WITH RECURSIVE firsts AS (
    SELECT qualifiedName AS path, min(hit_pos) AS pos FROM hits WHERE qualifiedName IS NOT NULL GROUP BY 1),
walk(hit_pos, cur, step) AS (
    SELECT hit_pos, qualifiedName, 0 FROM hits WHERE qualifiedName IS NOT NULL
    UNION ALL
    SELECT hit_pos, nxt, step + 1
    FROM (SELECT hit_pos, step,
                 CASE WHEN strpos(s, '/') > 0 THEN regexp_extract(s, '^(.*)/[^/]*$', 1, 's') END AS nxt
          FROM (SELECT hit_pos, step,
                       CASE WHEN ends_with(cur, '/') THEN left(cur, length(cur) - 1) ELSE cur END AS s
                FROM walk))
    WHERE nxt IS NOT NULL),
found AS (SELECT w.hit_pos, w.step, f.pos FROM walk w JOIN firsts f ON w.cur = f.path WHERE w.step > 0),
agg AS (SELECT hit_pos, arg_min(pos, step) AS parent, count(*) AS depth, arg_max(pos, step) AS top
        FROM found GROUP BY hit_pos)
SELECT h.hit_pos, a.parent AS parent_hit_pos, CAST(coalesce(a.depth, 0) AS INTEGER) AS depth,
       coalesce(a.top, h.hit_pos) AS root_hit_pos
FROM hits h LEFT JOIN agg a ON h.hit_pos = a.hit_pos
