SELECT movie_id FROM ids
WHERE movie_id NOT IN (SELECT imdb_id FROM valid_pay)
