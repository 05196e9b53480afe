WITH directed AS (SELECT * FROM listable WHERE list_dot_product(features, features) > 0)
SELECT movie_id,
       CAST(row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id) AS INT) AS position,
       similar_movie_id, similar_title, similarity
FROM (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, b.title AS similar_title,
           list_cosine_similarity(a.features, b.features) AS similarity
    FROM directed a JOIN directed b ON a.movie_id <> b.movie_id
)
QUALIFY position <= 10
