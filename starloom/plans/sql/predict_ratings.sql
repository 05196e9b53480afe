SELECT user_id, movie_id, rating, score AS prediction, score - rating AS error FROM scored
