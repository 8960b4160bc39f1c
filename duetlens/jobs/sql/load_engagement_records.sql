-- uses: decoded_lines
SELECT * EXCLUDE (fault) FROM decoded_lines QUALIFY count(fault) OVER (PARTITION BY load_id) = 0
