SELECT id, count(*) AS n_hits, min(hit_pos) AS first_hit_pos,
       list(hit_pos ORDER BY hit_pos) AS positions
FROM hits GROUP BY id HAVING count(*) > 1
