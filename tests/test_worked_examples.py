"""Small test cases with expected results computed by hand, independently of any SQL."""

import math
from typing import NamedTuple

import pytest

from kithstars.graph.shared_friends import IDS_PER_CHUNK
from kithstars.operators.packed_lists import MAX_PACKED_IDS
from kithstars.plans.catalog import QUERIES
from tests.comparison import assert_same_rows, rows_of
from tests.inputs import (
    make_symmetric_friend_lists,
    write_data_folder,
    timestamp_at_hour,
)


class Example(NamedTuple):
    tables: dict
    expected: list


def make_review_rows(*ratings):
    return [(None, user, business, stars) for user, business, stars in ratings]


def make_pair_requests(*pairs):
    return [(request_id, *pair) for request_id, pair in enumerate(pairs)]


def make_post_events(*posts):
    return [
        (
            event_id,
            "post",
            None,
            user,
            "b",
            None,
            timestamp_at_hour(hour),
            timestamp_at_hour(9),
        )
        for event_id, (user, hour) in enumerate(posts)
    ]


# A 4-cycle a-b-d-c attached to the path d-e-f, plus a one-way edge that must be ignored.
KITE = make_symmetric_friend_lists(["ab", "ac", "bd", "cd", "de", "ef"]) + [
    ("a", ["f"])
]

# Two triangles sharing the edge b-c, plus the pendant edge d-e.
DIAMOND = make_symmetric_friend_lists(["ab", "ac", "bc", "bd", "cd", "de"])

EXAMPLES = {
    "connection_degree": Example(
        {
            "friend_lists": KITE,
            "pair_requests": make_pair_requests("ba", "ad", "ea", "af", "az", "aa"),
        },
        [(0, 1, 1), (1, 2, 2), (2, 3, 2), (3, None, 0), (4, None, 0)],
    ),
    "tie_strength": Example(
        {"friend_lists": DIAMOND},
        [
            *[("a", end, 1, 2, 1 / 2) for end in "bc"],
            *[(end, "d", 1, 3, 1 / 3) for end in "bc"],
            ("b", "c", 2, 2, 1.0),
            ("d", "e", 0, 2, 0.0),
        ],
    ),
    "approx_triangle_total": Example({"friend_lists": DIAMOND}, [(10, 0.6, 2)]),
    "friend_graph_audit": Example(
        {
            "friend_lists": [
                ("a", ["b", "b", None, "a", "ghost"]),
                ("a", ["b", "c"]),
                ("b", ["a"]),
                ("c", None),
                (None, ["c"]),
            ]
        },
        [
            ("a", "extra_rows", 1),
            ("a", "null_entries", 1),
            ("a", "repeated_entries", 2),
            ("a", "self_listed", 1),
            ("a", "unknown_ids", 1),
            ("a", "one_way", 1),
        ],
    ),
    "reviewer_profiles": Example(
        {
            "reviews": make_review_rows(
                *zip([*"uuuvw", None], "xxyxzx", [5, 4, 3, 1, 2, 2])
            )
        },
        [
            ("u", 3, 2, 4.0, 2, 4.5, 1.0),
            ("v", 1, 1, 1.0, 1, 1.0, 4.5),
            ("w", 1, 1, 2.0, 0, None, None),
        ],
    ),
    "star_distribution": Example(
        {
            "reviews": make_review_rows(
                *[("u", "x", n) for n in (1, 1, 4.5, 5.5, math.nan)], (None, "y", 3)
            )
        },
        [
            ("x", 2, 0, 0, 0, 0, 2, 2.75, math.sqrt(16.5 / 4)),
            ("y", 0, 0, 1, 0, 0, 0, 3.0, 0.0),
        ],
    ),
    "score_changes": Example(
        {
            "score_lines": list(
                enumerate([" x \t2", "x\t4", "y\t4e0", "gone\t1", "new\tfive"])
            ),
            "reviews": make_review_rows(
                ("u", "x", 1), ("u", "x", 2), ("u", "y", 5), ("u", "new", 3)
            ),
        },
        [
            ("x", 4.0, 1.5, 1, 3, -2),
            ("y", 4.0, 5.0, 1, 1, 0),
            ("gone", 1.0, None, 3, None, None),
            ("new", None, 3.0, None, 2, None),
        ],
    ),
    "review_cascades": Example(
        {
            "friend_lists": KITE,
            "account_links": [(member, member.upper()) for member in "abcdef"],
            "review_events": make_post_events(*zip("AABCDEF", [0, 8, 1, 1, 2, 3, 3])),
        },
        [
            ("b", "a", timestamp_at_hour(0), None, "a", 0, 5),
            ("b", "b", timestamp_at_hour(1), "a", "a", 1, 5),
            ("b", "c", timestamp_at_hour(1), "a", "a", 1, 5),
            ("b", "d", timestamp_at_hour(2), "b", "a", 2, 5),
            ("b", "e", timestamp_at_hour(3), "d", "a", 3, 5),
            ("b", "f", timestamp_at_hour(3), None, "f", 0, 1),
        ],
    ),
    "business_association_rules": Example(
        {
            "reviews": make_review_rows(
                *[
                    (str(n), business, None)
                    for business, num_reviews in zip("xyz", (10, 20, 50))
                    for n in range(num_reviews)
                ]
            )
        },
        [
            ("x", "y", 1, 10, 1.0, 2.5),
            ("x", "z", 1, 10, 1.0, 1.0),
            ("y", "x", 1, 10, 0.5, 2.5),
            ("y", "z", 1, 20, 1.0, 1.0),
            ("x,y", "z", 2, 10, 1.0, 1.0),
            ("x,z", "y", 2, 10, 1.0, 2.5),
            ("y,z", "x", 2, 10, 0.5, 2.5),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    assert_same_rows(
        QUERIES[name](spark, write_data_folder(tmp_path, **tables)), expected
    )


def test_list_over_packing_limit_preserves_all_ids_in_order(spark, tmp_path):
    friend_ids = ["b", *map(str, reversed(range(MAX_PACKED_IDS + 100)))]
    lines = [f"a\t{','.join(friend_ids)}", "b\tz,a,c,z", "c\tb", "7\tb"]
    data_dir = write_data_folder(tmp_path, adjacency_lines=list(enumerate(lines)))
    chunks = [
        ",".join(friend_ids[start : start + IDS_PER_CHUNK])
        for start in range(0, len(friend_ids), IDS_PER_CHUNK)
    ]
    assert sorted(rows_of(QUERIES["pair_lists"](spark, data_dir))) == [
        ("a", "b", 0, chunks[0], "z,a,c"),
        ("a", "b", 1, chunks[1], ""),
        ("a", "b", 2, chunks[2], ""),
        ("b", "c", 0, "z,a,c", "b"),
    ]
