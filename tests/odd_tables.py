"""A small synthetic dataset of edge-case rows for the tests."""

import random

from tests.support import make_line_rows

GUEST_USER_ID = 1
START_TIMESTAMP = 1_600_000_000
SECONDS_PER_DAY = 86_400
GENRES = ["Drama", "Comedy", "Sci-Fi", "Children's", "(no genres listed)"]
RATINGS_HEADER = "userId,movieId,rating,timestamp"


def build_tables():
    rng = random.Random(7)
    users = [GUEST_USER_ID, -3, *range(10, 50), 2**32 + 10, 2**62]
    movies = [*range(1, 70), 2**40]
    ratings = _make_ratings(rng, users, movies)
    return {
        "ratings": ratings,
        "movies": _make_catalogue(rng, movies[:-8] + [900]),
        "links": [(1, "0000012", None), (2, "0000012", 7), (950, "99", 7)],
        "tags": _make_tags(),
        "profiles": _make_profiles(rng, movies),
        "user_factors": _make_factors(rng, users[:34] + [2**62, 800]),
        "movie_factors": _make_factors(rng, movies[:52] + [2**40, 900, 901]),
        "rating_lines": _make_rating_lines(rng, ratings),
        "movie_lines": _make_movie_lines(),
        "profile_lines": make_line_rows(
            {
                1: [
                    "userId,movieId,rating",
                    "7,1,4.5\r",
                    "7,1,4.5",
                    "8,2,5",
                    "8,2,5,1",
                    "8,3,0.4",
                    None,
                ],
                2: ["7,9,3", "9,2,1", "", "userId,movieId,rating", '"9",2,1', "9,2,+1"],
            }
        ),
        "unscreened_ratings": _make_unscreened_ratings(rng, ratings),
    }


def _make_ratings(rng, users, movies):
    def sample_rating(user, movie):
        base_rating = 3 + (movie % 5 - 2) * 0.5 + (user % 3 - 1) * (movie % 2 - 0.5) * 2
        return min(5.0, max(0.5, base_rating + rng.choice([-0.5, 0, 0, 0.5])))

    def sample_timestamp():
        return (
            START_TIMESTAMP
            + rng.randrange(0, 900, 25) * SECONDS_PER_DAY
            + rng.choice([0, 900, 1800, 1801, 3601, 5500])
        )

    pairs = [
        (user, movie)
        for user in users
        for movie in rng.sample(movies, rng.choice([2, 30, 50, 65]))
    ]
    pairs += [(GUEST_USER_ID, rng.choice(movies)) for _ in range(len(pairs) // 2)]
    rows = [
        (user, movie, sample_rating(user, movie), sample_timestamp())
        for user, movie in pairs
    ]
    rows += rng.sample(rows, 20)
    rows += [
        (12, 3, rating, START_TIMESTAMP + 2000 * SECONDS_PER_DAY)
        for rating in (None, float("nan"), -1.0, 0.0, 99.0)
    ]
    rows += [
        (13, movie, 3.25, timestamp)
        for movie, timestamp in enumerate((None, 0, -5, 1, 4 * 10**9 + 1), 1)
    ]
    rows += [
        (13, 1, 4.0, None),
        (14, 1, 2.0, 4 * 10**9),
        (14, 1, 4.5, 4 * 10**9),
        (700, 5, None, None),
    ]
    rows += [
        (600 + step // 2, 500 + (step + 1) // 2, 4.0, START_TIMESTAMP)
        for step in range(9)
    ]
    rng.shuffle(rows)
    return rows


def _make_unscreened_ratings(rng, ratings):
    """Build ratings for three accounts chained an hour apart, a linked pair, and near misses of each screening rule."""

    def make_session(user, timestamp, movies=range(1, 6), stars=5.0):
        return [
            (user, movie, stars, timestamp and timestamp + 7 * movie)
            for movie in movies
        ]

    start = START_TIMESTAMP + 3000 * SECONDS_PER_DAY
    rows = (
        make_session(2**62, start)
        + make_session(-3, start + 3600)
        + make_session(12, start + 7200)
        + make_session(13, start + 10801)
    )
    rows += (
        make_session(14, start, [1, 2, 3, 4, 4, 4])
        + make_session(15, start, stars=4.5)
        + make_session(12, start + 7200)
    )
    rows += (
        make_session(70, 5, range(20, 27), 0.5)
        + make_session(71, 9, range(22, 29), 0.5)
        + [(70, 1, float("nan"), 5)]
    )
    for user in (80, 81):
        rows += (
            make_session(user, None)
            + make_session(user, 0)
            + make_session(user, start, stars=99.0)
            + [(user, 1, None, None)]
        )
    redelivered = rng.sample(ratings, 90)
    return rows + [
        (*row[:3], row[3] and row[3] + index % 3 - 1)
        for index, row in enumerate(redelivered)
    ]


def _make_catalogue(rng, movies):
    titles = [
        None,
        "",
        "(1999)",
        "Lamp, The (1975)  ",
        'Say "Hi" \\ (2001) (0005)',
        "Years (2001-2003)",
    ]
    titles += [
        "Noël (2001)",
        "Noe\u0308l (2001)",
        "Wide (２００１)",
        "Newline (1988)\n",
        " Long " * 2000,
    ]
    genres = [None, "", "|", "Drama|Drama|", "drama|Ünusual"]
    return [
        (
            movie,
            titles[index] if index < len(titles) else f"Film {movie} ({1950 + index})",
            (
                genres[index]
                if index < len(genres)
                else "|".join(rng.sample(GENRES, rng.randint(1, 3)))
            ),
        )
        for index, movie in enumerate(movies)
    ]


def _make_factors(rng, ids):
    vectors = [[rng.randint(-2, 6) / 4 for _ in range(8)] for _ in ids]
    vectors[2], vectors[4], vectors[6] = (
        [0.0] * 8,
        vectors[3],
        [2 * x for x in vectors[5]],
    )
    return list(zip(ids, vectors))


def _make_profiles(rng, movies):
    users_by_batch = {1: [900, 901], 2: [10], 5: [900, 11], 6: [902], 9: [900, 902]}
    rows = [
        (batch, user, rng.choice(movies), rng.choice([1.0, 2.5, 4.0, 5.0, None, 7.0]))
        for batch, users in users_by_batch.items()
        for user in users
        for _ in range(9)
    ]
    rows += [
        (3, 903, 999, 4.0),
        (3, 904, 1, None),
        (4, 904, 2, 3.0),
        (4, 904, 2, 5.0),
        (4, -3, 1, 0.5),
    ]
    return [(batch, line_no, *rest) for line_no, (batch, *rest) in enumerate(rows, 2)]


def _make_tags():
    texts = [
        "Café",
        " cafe\u0301 ",
        "CAFÉ",
        "e\u0301" * 5000,
        None,
        "",
        "  ",
        "\tfun",
        "a  b",
        *"bcdZ",
    ]
    rows = [(user, 1, text, START_TIMESTAMP) for user, text in enumerate(texts)]
    return [
        *rows,
        (1, 1, "Cafe\u0301", None),
        (3, 60, "b", START_TIMESTAMP),
        (3, 970, "Жар", None),
    ]


def _make_rating_lines(rng, ratings):
    eligible_rows = [
        row
        for row in ratings
        if row[0] > 0 and row[0] < 10**18 and row[3] and row[3] < 2 * 10**9
    ]

    def sample_lines(count, offset_seconds):
        rating_values = ["4", "4.0", "2.50"]
        return [
            f"{u},{m},{rng.choice(rating_values)},{t + offset_seconds}"
            for u, m, _, t in rng.sample(eligible_rows, count)
        ]

    malformed = [
        None,
        "",
        "\r",
        RATINGS_HEADER,
        "1,2,3",
        "1,2,3,4,5",
        "1;2;3;4",
        "1,2,NaN,4",
        " 1,2,3,4",
    ]
    malformed += [
        "1,2,3.,4",
        "1,2,.5,4",
        "1,2,5.5,4",
        "1,2,3,-4",
        '"1",2,3,4',
        f"{10**18},2,3,4",
        "1,2,3,4\r\r",
    ]
    malformed += ["١,2,3,4", "1,2,3," + "9" * 5000, "\ufeff1,2,3,4", "1,2,3,4\n"]
    duplicates = sample_lines(5, 0)
    return make_line_rows(
        {
            10: [
                "\ufeff" + RATINGS_HEADER + "\r",
                *(line + "\r" for line in sample_lines(40, -SECONDS_PER_DAY)),
                *duplicates,
            ],
            20: [
                "5,5,5,5",
                *malformed,
                *sample_lines(40, 0),
                "007,1,0.5,0",
                "7,2,5,4000000001",
            ],
            30: [RATINGS_HEADER],
            40: [
                RATINGS_HEADER,
                *duplicates,
                *sample_lines(60, SECONDS_PER_DAY),
                f"8,1,3,{START_TIMESTAMP + 1000 * SECONDS_PER_DAY}",
            ],
            50: [
                None,
                f"8,2,3,{START_TIMESTAMP + 880 * SECONDS_PER_DAY}",
                f"8,3,3,{START_TIMESTAMP + 880 * SECONDS_PER_DAY - 1}",
            ],
        }
    )


def _make_movie_lines():
    return make_line_rows(
        {
            1: [
                "movieId,title,genres",
                '1,"Lamp, The (1975)",Drama\r',
                '2,"Say ""Hi"", Noe\u0308l \\ (2001)",',
                '3,"Unclosed (1990),Drama',
                "4,Lamp, The (1975),Drama",
                '5,Bare "quote",Drama',
                '"6","",""',
                "7, padded ,Drama|",
                '8,"' + 'long, ""very"" ' * 20_000 + '",Drama',
                '9,"closed"early,Drama',
                "movieId,title,genres",
                "",
                None,
            ],
            2: [
                "3000,Dropped first line,Drama",
                "3001,New,War",
                "3001,,War",
                "1,,",
                "x,Bad id,War",
            ],
        }
    )
