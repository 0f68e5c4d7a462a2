"""A small test dataset in which nearly every row is an edge case.

All texts, names and store responses are synthetic, including the malformed ones.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN = float("nan")

LEXICON = [
    ("the", None, True, True, 0),
    ("is", "be", True, False, 0),
    ("was", "be", False, False, 0),
    ("be", None, False, True, 0),
    ("not", None, True, False, -1),
    ("transfers", "transfer", False, False, 0),
    ("crashed", "crash", False, False, -1),
    ("times", "time", False, False, 0),
    ("better", "good", False, True, 1),
    ("good", "fine", False, False, 1),
    ("things", "the", False, False, 0),
    ("ours", "i", False, False, 0),
    ("u", "you", False, False, 0),
    ("slow", None, False, False, -1),
    ("2fa", None, False, False, -1),
    ("café", None, False, False, 1),
]

TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "None",
    "none",
    " N/A",
    "\n",
    "#",
    "Transfer is slow",
    "transfer is slow",
    "Transfer is slow ",
    "slow slow slow transfer",
    "The transfers crashed 3 times 2fa",
    "Login was better, not good",
    "Nice design in general",
    "Cannot sign-in",
    "Quick and easy",
    "dark mode please",
    "dark  mode",
    "u like ours things",
    'She said "help", twice\r\nthen left',
    "back\\slash\\",
    '"',
    ",",
    "lone\rreturn",
    "tab\there",
    "CAFÉ menu",
    "café menu",
    "ጥሩ ነው",
    "𝐨𝐤 2𝐨k 𝐨ui ui_ <ui>",
    "😡😡",
    "50% fee (beta) a.t.m",
    "Please add fingerprint login",
    "please add fingerprint and budget tools",
    "Join  our group to EARN daily with friends",
    "join our group to earn daily with friends\t",
    "😡" * 508 + " good slow",
    "x" * 511 + " slow crashed",
    " ".join(f"{first}{second}word" for first in "abcdefgh" for second in "abcdefgh"),
]

DATES = [
    None,
    "",
    "N/A",
    "last week",
    "2024-03-10",
    "2024-03-10 02:30:00",
    "2024-02-30",
    "2024-02-29",
    "2023-02-29 10:00:00",
    "2024-03-01T01:00:00+03:00",
    "2024-12-31T23:59:59.999999-11:00",
    "2024-03-01T24:00:00",
    "2024-03-01 10:00",
    "03/04/2024",
    "13/04/2024",
    "3/4/2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    " 2024-03-10",
    "2024-03-10\n",
    "２０２４-03-10",
    "2024-03-10T10:00:00Z",
]

BANKS = [
    (1, "North Bank", "North"),
    (2, "Crédit du Sud/Est, S.A.", "Sud"),
    (5, "People's & Sons", "People"),
    (7, "007", "Agent"),
    (9, "Quiet Bank", "Quiet"),
]

THEMES = [
    None,
    "General Feedback",
    "Feature Requests",
    "Feature Requests",
    "UI & Design",
    "Customer Support",
    "Transaction Performance",
    "Account Access Issues",
    "ui & design",
]

_BANK_NAMES = [name for _, name, _ in BANKS[:4]]
_RECORD = {
    "id": "k",
    "content": "Transfer is slow",
    "score": 2,
    "at": "2024-03-10 02:30:00",
}
_EDGE_CASE_RECORDS = [
    {},
    {"id": 7, "content": ["x"], "score": "4", "at": 20240310},
    {"id": None, "content": 'a "b"\r\n😡', "score": 4.0, "at": "2024-03-10T02:30:00"},
    {
        "content": True,
        "score": 2**31,
        "at": "2024-02-30 00:00:00",
        "reply": {"score": 1},
    },
    {"content": "", "score": -(2**31), "at": "2024-03-10 02:30:00 ", "ID": "upper"},
]
_GOOD_BODIES = [
    "[]",
    json.dumps([_RECORD, _RECORD]),
    f" {json.dumps(_EDGE_CASE_RECORDS, indent=1)}\n",
]
_BAD_BODIES = [
    None,
    "",
    "unavailable",
    "null",
    json.dumps(_RECORD),
    json.dumps([_RECORD, _RECORD])[:-9],
    json.dumps([_RECORD]) + " x",
    json.dumps([_RECORD]) + "]",
    json.dumps([_RECORD]) + ",[]",
    json.dumps([_RECORD, None]),
    json.dumps([_RECORD, 5]),
    json.dumps([[_RECORD]]),
    str([_RECORD]),
]


def tables(seed: int = 11) -> dict[str, list]:
    """Generate rows for all standard tables, deterministically for a given seed."""
    rng = random.Random(seed)
    return {
        "store_feed": _generate_store_feed(rng),
        "feed_pages": _generate_feed_pages(rng),
        "raw_reviews": _generate_raw_reviews(rng),
        "staged_reviews": _generate_staged_reviews(rng),
        "stored_reviews": _generate_stored_reviews(rng),
        "app_registry": [
            (3, _BANK_NAMES[0], "app.home"),
            (1, _BANK_NAMES[1], "app.away"),
            (8, _BANK_NAMES[2], "app.home"),
            (2, "Unlisted", "app.away"),
            (4, _BANK_NAMES[3], "app.abroad"),
            (5, "Quiet Bank", "app.none"),
        ],
        "banks": BANKS,
        "bank_changes": [
            (1, 1, "upsert", "North Group", "N", datetime(2024, 5, 1)),
            (2, 1, "delete", None, None, datetime(2024, 1, 1)),
            (3, 5, "upsert", "Kept?", "K", datetime(2024, 2, 2)),
            (4, 5, "delete", None, None, datetime(2024, 2, 2)),
            (5, 20, "upsert", "North Group", "a" * 256, datetime(2024, 1, 1)),
            (6, 21, "DELETE", None, None, datetime(2024, 1, 1)),
            (7, 22, "upsert", "😡" * 100, "a" * 255, datetime(2024, 1, 1)),
            (8, 23, "upsert", "n" * 101, "", datetime(2024, 1, 1)),
            (9, 99, "delete", None, None, datetime(2024, 1, 1)),
        ],
        "theme_rules": [
            (5, 20, "Fees", "%"),
            (4, 20, "Beta", "(BETA)"),
            (3, 30, "Cash", "a.t.m"),
            (9, 10, "Food", "Café"),
            (8, 40, "Odd", "ui_"),
            (7, 40, "Odd", "\\"),
            (1, 50, "Speed", "slow "),
            (2, 50, "Pace", "slow "),
            (6, 60, "Any", "s.ow"),
        ],
        "lexicon": LEXICON,
    }


def _generate_store_feed(rng: random.Random) -> list[tuple]:
    markets = [
        ("app.home", "et", "en"),
        ("app.home", "et", "en"),
        ("app.home", "us", "en"),
        ("app.away", "us", "en"),
        ("app.away", "us", "en"),
        ("app.away", "et", "am"),
        ("app.away", "ET", "en"),
        ("app.abroad", "gb", "en"),
        ("app.stray", "et", "en"),
    ]
    base_times = [
        datetime(2024, 3, 10),
        datetime(2024, 11, 3),
        datetime(1969, 12, 31, 20),
    ]
    versions = [
        None,
        "3.9.1",
        "3.10.0",
        "03.9.1",
        "3.9",
        "1.0.9999999999",
        "3.9.1\n",
        "10.0.0",
    ]
    rows = []
    for feed_seq in range(-6, 800, 2):
        app_id, country, language = rng.choice(markets)
        posted_at = rng.choice(base_times) + timedelta(
            hours=rng.randrange(9), microseconds=rng.randrange(2)
        )
        fetched_at = posted_at + timedelta(hours=rng.choice([-1, 2, 24, 25, 9000]))
        score = rng.choice(
            [None, 1, 1, 1, 2, 2, 2, 5, 0 if app_id == "app.stray" else 3]
        )
        rows.append(
            (
                feed_seq,
                f"key{rng.randrange(60)}",
                app_id,
                country,
                language,
                rng.choice(TEXTS),
                score,
                rng.choice([None, *[posted_at] * 8]),
                fetched_at,
                rng.choice(versions),
            )
        )
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_feed_pages(rng: random.Random) -> list[tuple]:
    responses = [(200, body) for body in _GOOD_BODIES * 20 + _BAD_BODIES]
    responses += [(404, "[]"), (None, None), (503, _GOOD_BODIES[1])]
    return [
        (
            page_id,
            rng.randrange(8),
            rng.choice(["app.home", "app.away", "app.stray"]),
            rng.choice(["et", "et", "us", "us", "gb"]),
            "am" if page_id < 4 else "en",
            datetime(2024, 1, 1),
            status,
            body,
        )
        for page_id, (status, body) in enumerate(responses)
    ]


def _generate_raw_reviews(rng: random.Random) -> list[tuple]:
    ratings = [None, "", "NaN", "five", "4/5", "1e3", " 4", "4.", "+4", "٤", "4\n"]
    ratings += ["1", "4", "4.0", "4.5", "-1", "0.00001", "123456789012"] * 4
    banks = [*_BANK_NAMES * 2, None, "NA", "", "north bank", "North Bank "]
    rows = [
        (
            ingest_seq,
            rng.choice(TEXTS),
            rng.choice(ratings),
            rng.choice(DATES),
            rng.choice(banks),
            rng.choice(["Appmarket", None, "null", "Web, Form"]),
        )
        for ingest_seq in [-(2**63), 2**63 - 1, *range(0, 1500, 3)]
    ]
    rows.append((2000, "one of a kind", "3", None, "Lonely Bank", None))
    rng.shuffle(rows)
    return rows


def _generate_staged_reviews(rng: random.Random) -> list[dict]:
    def make_valid_row(batch_id: int, review_id: int) -> dict:
        return {
            "batch_id": batch_id,
            "review_id": review_id,
            "review": rng.choice(TEXTS[1:]) + rng.choice(["", "", " again"]),
            "rating": rng.choice([1.0, 1.5, 3.0, 5.0, 5.999]),
            "review_date": rng.choice([None, date(2024, 3, 10), date(1999, 12, 31)]),
            "bank": rng.choice(
                [*_BANK_NAMES * 4, None, "north bank", "Credit du Sud-Est SA", "0070"]
            ),
            "source": rng.choice([None, "Appmarket", "s" * 50, ""]),
            "sentiment_label": rng.choice(
                [None, "POSITIVE", "NEGATIVE", "positive", "😡" * 20]
            ),
            "sentiment_score": rng.choice(
                [None, NAN, 0.5, 0.99995, 0.12345, -9.99994, 9.99994]
            ),
            "identified_theme": rng.choice([*THEMES, "t" * 100]),
        }

    invalid_overrides = [
        {"review": None},
        {"rating": None},
        {"rating": NAN},
        {"rating": 0.999},
        {"rating": 6.0},
        {"rating": 1e10},
        {"rating": float("-inf")},
        {"sentiment_label": "POSITIVE" + " " * 13},
        {"sentiment_score": 9.99995},
        {"sentiment_score": float("inf")},
        {"sentiment_score": -10.0},
        {"identified_theme": "t" * 101},
        {"source": "s" * 51, "review": None},
    ]
    rows = [
        make_valid_row(batch_id, i)
        for batch_id in range(1, 22)
        for i in range(2, 18, 2)
    ]
    for batch_id, override in enumerate(invalid_overrides, start=5):
        rows.append({**make_valid_row(batch_id, 5), "bank": _BANK_NAMES[0], **override})
        rows.append(
            {**make_valid_row(1, 100 + batch_id), "bank": "Unlisted", **override}
        )
    rng.shuffle(rows)
    return rows


def _generate_stored_reviews(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 28),
        date(2024, 1, 29),
    ]
    dates += [date(2024, 2, 29), date(2024, 4, 1), date(2024, 9, 1)]
    scores = [None, *map(Decimal, ["0.5", "0.7999", "0.8", "0.9899", "0.99", "1", "1"])]
    labels = [
        None,
        "POSITIVE",
        "POSITIVE",
        "NEGATIVE",
        "NEGATIVE",
        "NEGATIVE",
        "negative",
    ]
    rows = [
        (
            review_id,
            rng.choice([1, 1, 1, 2, 2, 5, 404]),
            rng.choice(TEXTS[1:]),
            rng.randint(1, 5),
            rng.choice(dates),
            rng.choice(labels),
            rng.choice(scores),
            rng.choice(THEMES),
            rng.choice([None, "Appmarket"]),
        )
        for review_id in range(10, 1500, 3)
    ]
    rows.append((5, 7, "good", 3, None, "POSITIVE", None, None, None))
    rng.shuffle(rows)
    return rows
