SELECT * FROM good_rating_lines
