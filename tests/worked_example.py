"""Sample dataset of 24 synthetic reviews in six files, with rankings that can be verified by hand.

The mean review count across the six cuisines is 4. Nordic has the highest average score but only three reviews;
Cuban and Greek have exactly four each and tie; Thai has a negative review ratio of exactly 0.2; Diner has only
Negative reviews.
"""

from tests.support import write_file_atomically, make_review_line

P, N = "Positive", "Negative"

FILES = [
    [
        ("Thai", P, 10),
        ("Thai", P, 8),
        ("Greek", P, 4),
        ("Diner", N, 2),
        ("Nordic", P, 20),
    ],
    [
        ("Thai", N, 3),
        ("Greek", P, 6),
        ("Greek", "Neutral", 9),
        ("Cuban", P, 7),
        (None, P, 1),
    ],
    [
        ("Diner", N, 4),
        ("Diner", N, 1),
        ("Cuban", P, 5),
        ("Cuban", "positive", 8),
        ("Nordic", P, 20),
    ],
    [],
    [("Thai", P, 5), ("Diner", N, 3), ("Diner", N, 5), ("Greek", P, 2), (None, N, 1)],
    [("Thai", P, 10), ("Cuban", None, None), ("Diner", N, 6), ("Nordic", P, 20)],
]
REVIEWS = [review for file_reviews in FILES for review in file_reviews]

# 2024-01-01 00:00:00 UTC. The files arrive 5, 15, ... 55 seconds after this timestamp.
BASE_EPOCH_SECONDS = 1_704_067_200


def deliver_files(target_dir: str, file_indices=range(len(FILES))) -> None:
    for index in file_indices:
        lines = [make_review_line(*review) for review in FILES[index]]
        write_file_atomically(
            target_dir,
            f"{index}.json",
            lines,
            modified=BASE_EPOCH_SECONDS + 5 + 10 * index,
        )
