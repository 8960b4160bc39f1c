-- uses: decoded_responses
SELECT * EXCLUDE (items) FROM decoded_responses WHERE fault IS NOT NULL
