SELECT user_id, movie_id, rating, rated_at, rating_year FROM r
