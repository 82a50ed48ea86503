"""Edge-case rows for every rule. All data is synthetic, and much of it is intentionally malformed."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

BOUNDARY_DATES = [
    *(
        "20151231",
        "20160101",
        "20160131",
        "20160201",
        "20160229",
        "20160314",
        "20160315",
        "20160413",
        "20160414",
    ),
    *(
        "20160514",
        "20160515",
        "20160531",
        "20160601",
        "20160615",
        "20160616",
        "20160630",
        "20160701",
    ),
    *("19000101", "20991231"),
]
INVALID_DATES = [
    *("18991231", "21000101", "20150229", "20160431"),
    *("20160420\n", "２０１６０４２０", "+2016042", "201604200", "2016042 "),
]
MISSING_VALUES = [None, "", "null"]
DISTANCES = [
    "0",
    "1",
    "3",
    "10",
    "-1",
    "-0",
    "-5",
    "007",
    "999999",
    "1234567890",
    "3\n",
    "٣",
    "NULL",
    *MISSING_VALUES,
]
DISCOUNTS = [
    *(
        "20:5",
        "020:05",
        "0.9",
        "0.90",
        "1",
        "0",
        "1.5",
        "0:5",
        "0:0",
        "5:20",
        "999999999:1",
    ),
    *("1234567890:1", ".9", "1."),
    *(
        "20:5\n",
        "a,b",
        'say "hi"',
        " padded ",
        " ",
        "\\",
        '\\"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "#1",
        "九折",
    ),
    *('"null"', "x" * 5000, *MISSING_VALUES),
]
SKEWED_USER_ID = 7
USERS = [SKEWED_USER_ID] * 6 + [0, -3, 2**62, *range(10, 19)]
MERCHANTS = [0, 7, 11, 12, 13, -1, 2**62]
COUPONS = [None, None, 0, 1, 2, 3, -4]

MALFORMED_TREES = [
    (-2, ""),
    (100, "1:leaf=0.5"),
    (
        101,
        "0:[distance<2] yes=1,no=9,missing=2\n\t1:leaf=0.25\n\t2:leaf=-0.125\n\t1:leaf=4",
    ),
    (
        103,
        "0:[buy_total<1.5] yes=1,no=2,missing=1\n\t1:[is_weekend<1] yes=0,no=3,missing=1\n\t\t3:leaf=1\n\t2:leaf=-1",
    ),
    (
        107,
        "junk\n0:[Distance<99] yes=1,no=1,missing=2\n\t1:leaf=8\n"
        "\t2:leaf=1e3\n 2:leaf=2\n\t2:leaf=3\r\n\t02:leaf=0.75\n",
    ),
]

EXPORT_LINES = [
    "USER_ID,whatever",
    "user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date",
    "",
    "\r",
    "\r\r",
    " ",
    ",,,,,,",
    ",,,,,",
    "1;2;3;0.9;1;20160501;null",
    *(
        f"{prefix}{suffix}"
        for prefix in (
            "7,11,1,20:5,1,20160501",
            "007,11,null,,,null",
            "7,,1,0.9,1,20160501",
            "7,11,-1,0.9,x,20160501",
            "7,11,1234567890,0.9,1,20160501",
            '7,11,1,"0.9",-1,20160231',
            "7,11,1, 九折 ,1.0,2016",
            "999999999999999999,11,1,0.9,1,20160702",
            "1000000000000000000,11,1,0.9,1,20160702",
            "７,11,1,0.9,1,20160702",
        )
        for suffix in (
            "",
            "\r",
            ",null",
            ",20160503\r",
            ",20160503\r\r",
            ",NULL",
            ",null,",
        )
    ),
]
EXPORT_FILES = [
    *(
        "offline/odd.csv",
        "scoring/odd.csv",
        "online/odd.csv",
        "offline/a b/c+d%20[1].csv",
    ),
    *("offline/odd.CSV", "Offline/odd.csv", "offline.csv", "old/offline/odd.csv"),
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table. One skewed user ID accounts for about a third of them."""
    rng = Random(5)
    offline_rows = [_random_shop_row(rng, date(2016, 1, 1), 182) for _ in range(900)]
    scoring_rows = [
        row[:6]
        for row in (_random_shop_row(rng, date(2016, 7, 1), 31) for _ in range(200))
        if row[2] is not None
    ]
    actions = [0, 0, 1, 2, 9, None]
    online_coupons = ["1", "01", "fixed", *MISSING_VALUES]
    online_rows = [
        (
            user_id,
            merchant_id,
            rng.choice(actions),
            rng.choice(online_coupons),
            rate,
            *dates,
        )
        for user_id, merchant_id, _, rate, _, *dates in offline_rows[:400]
    ]
    lines = [
        (file_name, line_number, text)
        for file_name in EXPORT_FILES
        for line_number, text in enumerate(EXPORT_LINES, 1)
    ]
    return {
        "offline_log": offline_rows + offline_rows[:80],
        "scoring_log": scoring_rows + scoring_rows[:30],
        "online_log": online_rows + online_rows[:40],
        "offline_feed": _messages(rng, [*offline_rows[:60], *scoring_rows[:60]]),
        "log_lines": [
            *lines,
            ("offline/long_s.csv", 1, "uſer_id"),
            ("scoring/bare.csv", 1, "7,11,2,0.9,1,20160704"),
        ],
        "model_trees": MALFORMED_TREES,
    }


def _random_date(
    rng: Random, start_date: date, num_days: int, missing_rate: float
) -> str | None:
    valid_date = f"{start_date + timedelta(days=rng.randrange(num_days)):%Y%m%d}"
    pools = rng.choices(
        [[valid_date], BOUNDARY_DATES, INVALID_DATES, MISSING_VALUES],
        [0.8 - missing_rate, 0.15, 0.05, missing_rate],
    )
    return rng.choice(pools[0])


def _random_shop_row(rng: Random, start_date: date, num_days: int) -> tuple:
    base_date = start_date + timedelta(days=rng.randrange(num_days))
    fields = (
        rng.choice(values)
        for values in (USERS, MERCHANTS, COUPONS, DISCOUNTS, DISTANCES)
    )
    return (
        *fields,
        _random_date(rng, base_date, 1, 0.1),
        _random_date(rng, base_date - timedelta(days=2), 22, 0.35),
    )


def _messages(rng: Random, receipts: list[tuple]) -> list[tuple]:
    """Generate conflicting feed messages for the receipts, with tied timestamps before and after the end of July."""
    timestamps = [
        datetime(2016, 7, 9),
        datetime(2016, 7, 31, 23, 59, 59),
        datetime(2016, 8, 1),
        datetime(2016, 8, 9, 12),
    ]
    messages = []
    for message_id in rng.sample(range(-50, 1000), 400):
        user_id, _, coupon_id, _, _, date_received = rng.choice(receipts)[:6]
        _, merchant_id, _, rate, distance, _, purchase_date = _random_shop_row(
            rng, date(2016, 3, 1), 160
        )
        messages.append(
            (
                message_id,
                rng.choice(timestamps),
                user_id,
                merchant_id,
                coupon_id,
                rate,
                distance,
                date_received,
                purchase_date,
            )
        )
    # The first message adds a merchant to the history, and the later correction removes it.
    messages.append(
        (2000, timestamps[0], 10, 555, 9, "0.9", "2", "20160401", "20160402")
    )
    messages.append(
        (2001, timestamps[3], 10, 556, 9, "0.9", "4", "20160401", "20160620")
    )
    return messages + messages[:50]
