"""Small synthetic test tables with skewed keys, nulls, duplicates and malformed values."""

import math
import random
from itertools import combinations

from tests.inputs import timestamp_at_hour

# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
USERS = [*map(str, range(44)), "007", " 7", "ｚ", "\U0001d4b6"]
ACCOUNTS = [*[f"u{n}" for n in range(30)], "U1", ""]
BUSINESSES = [*[f"b{n}" for n in range(26)], "B1", "b1 ", "", "ｚ", "\U0001d4b6"]

STARS = [1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 5.0]
EDGE_CASE_STARS = [None, math.nan, math.inf, -math.inf, 3.5, 4.5, 0.0, -1.0, 10.0]
EDGE_CASE_NUMBERS = [
    *["4", " 4.0", "4.0 ", "+4.0", "4.0E0", "45e-1", ".5", "5.", "-1.0"],
    *[
        "",
        " ",
        "five",
        "4,5",
        "NaN",
        "Infinity",
        "1e999",
        "4f",
        "0x4",
        "4_0",
        "4 ",
        "٤",
    ],
]
ADDRESSES = [
    "1 Elm StPalo Alto, CA 94301",
    "2 Palo Alto AveEastmere, CA 94041",
    "3 Oak Rdpalo alto, CA 94306",
    '"Pier" 9 (rear)Westmere, MA 02110',
    "Plaza: 100%_Café RowWestmere, MA 02110 ",
    "Café RowEastmere, Ca 9404",
    "Palo  Alto, CA 94301 ",
    "",
]
CATEGORIES = [
    "List(Cafes, Food)",
    "List(Food, Books, Music & Video, Food)",
    "List(,  Cafes, , Bars (late))",
    "List()",
    "List(Food",
    "list(food)",
    "",
]
AREAS = [
    "Palo Alto",
    "Palo Alto",
    "Palo Alto, CA",
    "mere",
    "%_",
    ".",
    "(rear)",
    "é",
    "",
    None,
]


def generate_edge_case_tables(seed=0):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    friend_lists = _generate_friend_lists(rng)
    request_pairs = [(user, rng.choice(ids)) for user, ids in friend_lists if ids]
    request_pairs += [rng.choices([*USERS, None, "ghost"], k=2) for _ in range(120)] + [
        ("4", "0")
    ] * 90
    links = [(user, rng.choice(ACCOUNTS)) for user in rng.choices(USERS, k=50)]
    return {
        "friend_lists": friend_lists,
        "reviews": _generate_reviews(rng),
        "businesses": _generate_businesses(rng),
        "adjacency_lines": list(enumerate(_generate_adjacency_lines(rng))),
        "review_lines": list(enumerate(_generate_review_lines(rng))),
        "business_lines": list(enumerate(_generate_business_lines(rng))),
        "score_lines": list(enumerate(_generate_score_lines(rng))),
        "pair_requests": [
            (request_id, *pair) for request_id, pair in enumerate(request_pairs)
        ],
        "areas": list(enumerate(AREAS)),
        "account_links": [*links, *links[:5], ("0", "u0"), (None, "u1"), ("1", None)],
        "review_events": _generate_events(
            rng, ["post", "post", "edit", "delete"], _generate_reviews(rng)
        ),
        "friend_events": _generate_events(
            rng, ["add", "add", "remove"], _generate_link_changes(rng)
        ),
        "held_reviews": [
            (held_id, *row[1:]) for held_id, row in enumerate(_generate_reviews(rng))
        ],
    }


def _generate_friend_lists(rng):
    """Generate two hubs, a clique, random edges, a path and a separate component; some edges are one-way."""
    connected_users = USERS[:34] + USERS[44:]
    edges = [("0", user) for user in connected_users] + [
        ("4", user) for user in connected_users[::2]
    ]
    edges += [
        *combinations(USERS[10:19], 2),
        *[rng.sample(connected_users, 2) for _ in range(45)],
    ]
    adjacency = {user: [] for user in USERS}
    for src, dst in edges:
        adjacency[src].append(dst)
        if rng.random() < 0.9:
            adjacency[dst].append(src)
    for n in (33, 34, 35, 36, 37, 39, 40):
        adjacency[USERS[n]].append(USERS[n + 1])
        adjacency[USERS[n + 1]].append(USERS[n])
    rows = [
        (None, ["1", "2"]),
        ("43", None),
        ("2", [None, "ghost", "2", ""]),
        ("", ["2"]),
    ]
    for user, ids in adjacency.items():
        rng.shuffle(ids)
        rows += [
            (user, ids[start : start + 7]) for start in range(0, max(len(ids), 1), 6)
        ]
    return rows + rng.sample(rows, 8)


def _generate_reviews(rng):
    """Generate skewed reviews: one user and one business each have about a third of the rows."""
    rows = [
        (
            rng.choice([f"r{rng.randrange(400)}"] * 20 + [None, ""]),
            rng.choice([*ACCOUNTS, None, *["u0"] * 16]),
            rng.choice([*BUSINESSES, None, *["b0"] * 16]),
            rng.choice(STARS if rng.random() < 0.85 else EDGE_CASE_STARS),
        )
        for _ in range(330)
    ]
    return rows + rng.sample(rows, 20)


def _generate_businesses(rng):
    ids = rng.choices([*BUSINESSES, "unreviewed", None], k=60)
    rows = [
        (b, rng.choice([*ADDRESSES, None]), rng.choice([*CATEGORIES, None]))
        for b in ids
    ]
    return rows + [("b0", ADDRESSES[0], CATEGORIES[0])] * 25


def _generate_adjacency_lines(rng):
    friend_lists = [
        (user or "", [i or "" for i in ids or ()])
        for user, ids in _generate_friend_lists(rng)
    ]
    edge_cases = ["", "\t", "lonely", "5\t6,,7,\tfurther field", "6\t 7,007,5"]
    return [f"{user}\t{','.join(ids)}" for user, ids in friend_lists] + edge_cases


def _generate_review_lines(rng):
    lines = [
        "::".join("" if v is None else str(v) for v in row)
        for row in _generate_reviews(rng)
    ]
    edge_cases = [
        "",
        "r1::u1::b1",
        "r1,u1,b1,4.0",
        "n1::u1::b1::4.0::more",
        "n2:::u1::b0::4",
        "::::::3",
    ]
    return (
        lines + edge_cases + [f"n3::u2::b0::{number}" for number in EDGE_CASE_NUMBERS]
    )


def _generate_business_lines(rng):
    lines = [
        "::".join(field or "" for field in row) for row in _generate_businesses(rng)
    ]
    return lines + [
        "",
        "b3",
        "b3:one colon",
        "b4::Palo Alto",
        "b5::x::y::more",
        "b6:::z",
    ]


def _generate_score_lines(rng):
    lines = [
        f"{business}\t{rng.choice(STARS)}" for business in rng.choices(BUSINESSES, k=30)
    ]
    edge_cases = [
        "",
        "b1",
        " b2\x01\t4.5",
        "\x00b3\t2",
        " b2\t4.5",
        "b7\t3.0\tmore",
        "gone\t1",
    ]
    return lines + edge_cases + [f"b8\t{number}" for number in EDGE_CASE_NUMBERS]


def _generate_link_changes(rng):
    users = [*USERS[:12], "0", "0", "0", "newcomer", None]
    return [rng.choices(users, k=2) for _ in range(300)]


def _generate_events(rng, kinds, payloads):
    """Generate events with late arrivals, tied or null timestamps, unknown kinds and duplicates."""
    events = []
    for event_id, payload in enumerate(payloads):
        event_hour = rng.randrange(0, 72, 6)
        event_at = timestamp_at_hour(event_hour) if rng.random() < 0.95 else None
        kind = rng.choice(kinds * 6 + [None, kinds[0].upper(), "other"])
        received_at = timestamp_at_hour(
            event_hour + rng.choice([-1, 0, 24, 24.0001, 200])
        )
        events.append((event_id, kind, *payload, event_at, received_at))
    return events + rng.choices(events, k=40)
