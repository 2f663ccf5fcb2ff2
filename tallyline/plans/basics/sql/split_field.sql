WITH feed AS (
    SELECT *, string_split(line, chr(9)) AS f FROM sale_feed
)
SELECT file_id, line_no, len(f) AS field_count, f[3] AS third_field, f[-1] AS last_field FROM feed
