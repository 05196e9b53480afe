WITH relevant AS (SELECT DISTINCT user_id, movie_id FROM bucketed WHERE bucket >= 8 AND rating >= 4),
tested AS (
    SELECT user_id, features, count(*) AS n FROM relevant JOIN user_factors USING (user_id) GROUP BY ALL
),
lists AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS place
    FROM (SELECT user_id, movie_id, list_dot_product(u.features, m.features) AS score FROM tested u, listable m)
    ANTI JOIN (SELECT * FROM bucketed WHERE bucket < 8) USING (user_id, movie_id)
    QUALIFY place <= 50
),
cutoffs(k) AS (VALUES (10), (50)),
per_user AS (
    SELECT k, user_id, n, count(*) FILTER (place <= k) AS hits,
           coalesce(sum(1 / log2(place + 1)) FILTER (place <= k), 0) AS gain
    FROM tested LEFT JOIN (SELECT * FROM lists JOIN relevant USING (user_id, movie_id)) USING (user_id), cutoffs
    GROUP BY k, user_id, n
)
SELECT k, count(user_id) AS n_users, avg(CAST(hits > 0 AS INT)) AS hit_rate, avg(hits / k) AS precision_at_k,
       avg(hits / n) AS recall_at_k,
       avg(gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(k, n))])) AS ndcg_at_k
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k
