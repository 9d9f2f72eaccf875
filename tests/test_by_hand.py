"""Check queries against hand-computed results on small tables, including ties and thresholds."""

import pytest

from tastemill.queries.catalog import all_queries
from tests.compare import assert_rows_equal
from tests.odd_tables import write_tables


def make_rating_rows(by_user: dict[int, dict[int, float]]) -> list[tuple]:
    return [
        (user, *entry, 0)
        for user, ratings in by_user.items()
        for entry in ratings.items()
    ]


def make_basket_tables() -> dict[str, list[tuple]]:
    """Build baskets where movies 1-4 have support 41, 40, 20 (the threshold) and 19 in 60 men."""
    baskets = [[1, 2, 3]] * 20 + [[1, 2]] * 20 + [[1, 1]] + [[4]] * 40
    segments = [("M", 25)] * 60 + [("F", 18)] * 20 + [("F", None)]
    return {
        "viewers": [
            (user, *segment, None, None) for user, segment in enumerate(segments)
        ],
        "star_ratings": [
            (user, m, None, 0) for user, basket in enumerate(baskets) for m in basket
        ],
    }


BASKET_TABLES = make_basket_tables()
MALE_ITEMSET_SUPPORTS = {
    "1": 41,
    "2": 40,
    "3": 20,
    "1,2": 40,
    "1,3": 20,
    "2,3": 20,
    "1,2,3": 20,
}

MEANS_TABLES = {
    "viewers": [
        (1, "F", 18, 3, None),
        (2, "M", None, 3, None),
        (3, "m", 25, None, None),
    ],
    "movies": [(10, None, "A|B|A"), (11, None, "A|")],
    "star_ratings": [(1, 10, 5, 0)]
    + make_rating_rows({1: {10: 5, 11: 2}, 2: {10: 2, 11: 6}, 3: {11: 4}, 9: {12: 1}}),
}

# User 1 has a mean rating of 3 and neighbors with weights 0.25, 0.5 and 1. Their mean-centered
# ratings for movie 9 are 1, -1 and 0.5. Only the second rated movie 22 (mean-centered rating 1).
NEIGHBOR_TABLES = {
    "half_star_ratings": make_rating_rows(
        {
            1: {1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0, 5: 5.0},
            2: {1: 2.0, 2: 1.0, 3: 5.0, 4: 1.5, 5: 3.0, 9: 3.5, 21: 1.5},
            3: {2: 2.0, 3: 4.0, 4: 3.0, 9: 2.0, 22: 4.0},
            4: {2: 2.0, 3: 3.0, 4: 4.0, 9: 3.5, 23: 2.5},
        }
    ),
    "holdout_pairs": [(1, 9), (1, 22)],
}

CASES = {
    "closed_movie_sets": (
        BASKET_TABLES,
        [("1", 1, 41, False), ("1,2", 2, 40, False), ("1,2,3", 3, 20, True)],
    ),
    "association_rules": (
        BASKET_TABLES,
        [
            ("1", 2, 40, 40 / 41, 60 / 41),
            ("2", 1, 40, 1.0, 60 / 41),
            ("3", 1, 20, 1.0, 60 / 41),
            ("2", 3, 20, 0.5, 1.5),
            ("3", 2, 20, 1.0, 1.5),
            ("1,2", 3, 20, 0.5, 1.5),
            ("1,3", 2, 20, 1.0, 1.5),
            ("2,3", 1, 20, 1.0, 60 / 41),
        ],
    ),
    "rule_based_suggestions": (
        BASKET_TABLES,
        [*[(user, 1, 3, 0.5) for user in range(20, 40)], (40, 1, 2, 40 / 41)],
    ),
    "surprising_movie_sets": (
        BASKET_TABLES,
        [
            ("1,2", 40, 82 / 3, 60 / 41),
            ("1,3", 20, 41 / 3, 60 / 41),
            ("2,3", 20, 40 / 3, 1.5),
            ("1,2,3", 20, 41 / 3, 60 / 41),
        ],
    ),
    "frequent_sets_by_segment": (
        BASKET_TABLES,
        [
            *[("M", 25, *entry, 60) for entry in MALE_ITEMSET_SUPPORTS.items()],
            ("F", 18, "4", 20, 20),
        ],
    ),
    "centered_ratings": (
        MEANS_TABLES,
        [
            *[(1, 10, 5, 1.0, 1.0)] * 2,
            (1, 11, 2, -2.0, -1.0),
            (2, 10, 2, 0.0, -2.0),
            (3, 11, 4, 0.0, 1.0),
            (9, 12, 1, 0.0, 0.0),
        ],
    ),
    "movie_gender_gap": (
        MEANS_TABLES,
        [(10, 2, 1, 5.0, 2.0, 3.0), (11, 1, 0, 2.0, None, None)],
    ),
    "user_rating_profiles": (
        MEANS_TABLES,
        [
            (1, 3, 2, 4.0, 2.0),
            (2, 1, 1, 2.0, 0.0),
            (3, 1, 1, 4.0, 0.0),
            (9, 1, 1, 1.0, 0.0),
        ],
    ),
    "genre_demographic_means": (
        MEANS_TABLES,
        [
            ("A", "gender", "F", 3, 4.0),
            ("A", "gender", "M", 1, 2.0),
            ("A", "gender", "m", 1, 4.0),
            ("A", "age", "18", 3, 4.0),
            ("A", "age", "25", 1, 4.0),
            ("A", "occupation", "3", 4, 3.5),
            ("B", "gender", "F", 2, 5.0),
            ("B", "gender", "M", 1, 2.0),
            ("B", "age", "18", 2, 5.0),
            ("B", "occupation", "3", 3, 4.0),
        ],
    ),
    "top_movies_per_genre": (
        {
            "viewers": MEANS_TABLES["viewers"],
            "movies": [(movie, None, "A") for movie in range(1, 5)],
            "star_ratings": [(1, m, 4, 0) for m in [1, 2, 3] * 10 + [2]]
            + [(1, 4, 5, 0)] * 9,
        },
        [
            ("A", "F", 1, 2, 11, 4.0),
            ("A", "F", 2, 1, 10, 4.0),
            ("A", "F", 3, 3, 10, 4.0),
        ],
    ),
    "segment_modularity": (
        {
            "viewers": [
                (1, "F", 18, None, "10001"),
                (2, "F", 25, None, "10099"),
                (3, "M", 18, None, "100"),
                (4, "M", 25, None, "20"),
            ],
            "half_star_ratings": [
                (user, (user + 1) // 2 * 10 + n, None, 0)
                for user in range(1, 6)
                for n in range(3)
            ],
        },
        [
            ("gender", 3, 2, 0.5),
            ("age", 3, 0, -0.5),
            ("occupation", 1, 2, 0.0),
            ("zip_area", 3, 1, -0.125),
        ],
    ),
    "hub_shortest_paths": (
        {
            "half_star_ratings": [
                (user, 10 * edge + n, 3.0, 0)
                for edge, users in enumerate([(1, 2), (2, 3), (3, 4), (4, 1), (7,)])
                for user in users
                for n in range(3)
            ]
        },
        [
            (1, 1, 0, 1.0),
            (2, 1, 1, 1.0),
            (4, 1, 1, 1.0),
            (3, 1, 2, 2.0),
            (7, 7, 0, 1.0),
        ],
    ),
    "movie_based_predictions": (
        {
            "half_star_ratings": make_rating_rows(
                {
                    1: {1: 2.0, 2: 1.0, 3: 5.0},
                    2: {1: 4.0, 2: 5.0, 3: 1.0},
                    3: {2: 4.5, 3: 5.0},
                }
            ),
            "holdout_pairs": [(3, 1), (9, 1), (3, 99)],
        },
        [(3, 1, 1, 4.0), (9, 1, 0, 3.0), (3, 99, 0, 2.5)],
    ),
    "neighborhood_size_sweep": (
        {
            "half_star_ratings": make_rating_rows(
                {
                    1: {1: 2.0, 2: 4.0, 9: 4.5},
                    2: {1: 1.0, 2: 3.0, 9: 5.0},
                    3: {1: 2.0, 2: 5.0, 9: 2.0},
                    4: {1: 5.0, 2: 1.0, 9: 1.5},
                }
            ),
            "holdout_pairs": [(1, 9)],
        },
        [
            (1, 1, 0.5, 0.5),
            (2, 1, 1.0, 1.0),
            *[(k, 1, 5 / 6, 5 / 6) for k in (5, 10, 20)],
        ],
    ),
    "neighbor_predictions": (
        NEIGHBOR_TABLES,
        [(1, 9, 3.142857, "neighbors"), (1, 22, 4.0, "neighbors")],
    ),
    "legacy_neighbor_predictions": (
        NEIGHBOR_TABLES,
        [(1, 9, 3.178571, "neighbors"), (1, 22, 5.0, "neighbors")],
    ),
    "nearest_centroid_species": (
        {
            "specimens": [
                (n, None, x, 0.0, 0.0, 0.0, species)
                for n, (x, species) in enumerate(
                    [(1.0, None), (2.0, "a"), *[(0.0, "b")] * 99]
                )
            ]
        },
        [
            (0, None, "a", 1.0),
            (1, "a", "a", 0.0),
            *[(n, "b", "b", 0.0) for n in range(2, 101)],
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, side_by_side, name):
    def check(query: str) -> None:
        tables, expected = CASES[query]
        (tmp_path / query).mkdir()
        result = all_queries()[query](spark, write_tables(tmp_path / query, tables))
        assert_rows_equal(result, expected, tolerance=1e-6)

    side_by_side(check, name)
