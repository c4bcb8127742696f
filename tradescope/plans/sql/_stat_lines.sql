-- uses: worlds
SELECT w.tournament, w.world, w.path, w.n_steps, l.step, l.cells,
       CASE WHEN l.step IS NULL THEN NULL WHEN w.n_steps = 0 THEN 0.0 ELSE l.step / w.n_steps END AS relative_time
FROM worlds w
JOIN (SELECT file_path, step, arg_min(cells, line_no) AS cells
      FROM (SELECT file_path, line_no, string_split(line, ',') AS cells,
                   TRY_CAST(split_part(line, ',', 1) AS INTEGER) AS step
            FROM stats_lines WHERE line_no > 0)
      WHERE step IS NOT NULL
      GROUP BY file_path, step) l
  ON l.file_path = w.path || '/stats.csv'
