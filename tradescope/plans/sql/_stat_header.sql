-- uses: worlds
SELECT w.path, string_split(s.line, ',') AS names
FROM worlds w JOIN stats_lines s ON s.file_path = w.path || '/stats.csv' AND s.line_no = 0
