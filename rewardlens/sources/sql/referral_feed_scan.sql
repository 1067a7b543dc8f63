SELECT * EXCLUDE (line_text) FROM feed_fields WHERE trim(line_text, ' ') <> '' AND field_count IS NOT NULL
