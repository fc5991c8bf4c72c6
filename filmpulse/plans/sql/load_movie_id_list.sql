SELECT movie_id FROM ids
