-- uses: groups
SELECT DISTINCT tournament, group_id AS id FROM groups
