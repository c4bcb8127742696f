-- The listing without files under folders whose name starts with '_'.
SELECT file_path, length,
       regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(file_path, '([^/]*)$', 1) AS file_name
FROM log_files
WHERE strpos(file_path, '/_') = 0
