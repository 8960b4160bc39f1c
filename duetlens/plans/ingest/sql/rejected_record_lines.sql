-- uses: decoded_lines
SELECT load_id, line_no, writer, fault FROM decoded_lines WHERE fault IS NOT NULL
