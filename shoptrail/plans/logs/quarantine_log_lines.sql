SELECT line_id, web_host, log_file, line, len(field)::INTEGER AS field_count,
       CASE WHEN line = '' THEN 'empty'
            WHEN len(field) < 4 THEN 'too_few_fields'
            ELSE 'short_url' END AS reason
FROM log_fields ANTI JOIN logged USING (line_id)
