"""A small test database of edge-case rows. All names, addresses and malformed lines are synthetic."""

import json

from tests.support import trade, utc

ACCOUNTS = [
    ("a1", 1, 3000, ["Fund", " Fund\t", "fund", None, "", " \n"]),
    ("a2", 1, 10000, ["\u00a0Fund\u3000", 'Gilt "A", B', "two\r\nlines"]),
    ("a3", None, None, ["Orphan", "Fund"]),
    ("a4", 2, 0, []),
    ("a5", 3, 500, None),
    ("a6", 5_000_000_000, None, ["null", "NA", "back\\slash", "#first"]),
    ("a7", 4, 700, ["Épargne", "E\u0301pargne"]),
]

ACCOUNT_UPDATES = [
    (5, 1, "a1", 1, 100, ["Fund"]),
    (5, 1, "a1", 1, 100, ["Fund"]),
    (4, 1, "a1", 1, 200, ["Lost"]),
    (1, 3, "a1", 9, 4000, ["Late", "Late"]),
    (6, 1, "a4", 2, 0, None),
    (7, 1, "a5", 3, 500, None),
    (8, 3, "a8", None, None, None),
    (9, 7, "a8", None, None, None),
    (10, 7, "a3", None, 50, ["Orphan"]),
    (11, 7, "a7", 4, 700, []),
]

# Three years of trades for one symbol, enough to fit per-symbol and per-year models.
REGULAR_TRADES = [
    trade(
        f"{2014 + n % 3}-0{1 + n % 2}-{1 + n % 28:02d}",
        n,
        "buy",
        "reg",
        str(2 + n % 7),
        str(n * (2 + n % 7)),
    )
    for n in range(1, 100)
]
CONSTANT_PRICE_TRADES = [
    trade(f"{2015 + n // 35}-02-01", n, "sell", "flat", "0.1", str(n / 10))
    for n in range(40)
]
INVALID_NUMBERS = (None, "", "n/a", "1,2", "1.2.3", "NaN", "Infinity", "1d")

TRADE_BUCKETS = [
    (
        "t1",
        1,
        [
            trade(),
            trade(),
            None,
            trade(code="BUY", price=" 3.5 ", total="35E-1"),
            trade(code=" buy"),
        ],
    ),
    (
        "t2",
        1,
        [
            trade("2015-12-31T23:59:59.999", code="Sell"),
            trade("2016-01-01", code="sell"),
            trade(None),
        ],
    ),
    (
        "t3",
        None,
        [
            trade(amount=0),
            trade(amount=-4, total="-2.5"),
            trade(amount=None),
            trade(symbol=None),
        ],
    ),
    (
        "t4",
        77,
        [
            trade(symbol=symbol, amount=1250, code="sell")
            for symbol in ("", "NA", "null", " a,b ", 'q"', "AAA")
        ],
    ),
    (
        "t5",
        2,
        [trade(symbol="bad", price=text, total=text) for text in INVALID_NUMBERS],
    ),
    ("t6", 3, []),
    ("t7", 3, None),
    (
        "t8",
        4,
        [
            trade("1969-12-31T23:59:59.5", code="ÜBER"),
            trade(code=None),
            trade(code=""),
            trade(price=None),
        ],
    ),
    ("t9", 5_000_000_000, REGULAR_TRADES + CONSTANT_PRICE_TRADES),
    (
        "ta",
        4,
        [
            trade("2012-05-05", 999_999, symbol="gone"),
            trade("2009-12-31", symbol="stale"),
        ],
    ),
]

TRADE_UPDATES = [
    (3, 1, "t1", 1, [trade(amount=7)]),
    (3, 1, "t1", 1, [trade(amount=7)]),
    (2, 1, "t1", 1, [trade(amount=8), trade(amount=9)]),
    (1, 2, "t1", 2, [None, trade("2011-01-31", 5, "SELL")]),
    (4, 2, "ta", 4, []),
    (5, 2, "t6", 3, None),
    (6, 2, "t7", 3, None),
    (7, 4, "tb", 6, [trade("2017-03-03"), trade("2010-01-01"), trade(None)]),
    (8, 4, "t1", 2, [None, trade("2011-01-31", 5, "SELL")]),
]


def _make_customer_json(key: str, **fields) -> str:
    return json.dumps({"_id": {"$oid": key}, **fields})


CUSTOMER_LINES = [
    (
        1,
        _make_customer_json(
            "c1",
            userName="ada",
            riskScore=3,
            accounts=[1, {"$numberLong": "1"}, None, "2", 4.5, 77],
        ),
    ),
    (
        1,
        _make_customer_json(
            "c2",
            userName=7,
            email=None,
            address="nowhere",
            birthDate={"$date": "1960-02-03T04:05:06.789+02:00"},
        ),
    ),
    (1, None),
    (1, ""),
    (1, '{"_id": {"$oid": "cut'),
    (1, '{"_id": {"$oid": "c9"}} trailing'),
    (1, '{"_id": {"$oid": "c9"}}, 5]'),
    (1, '[{"_id": {"$oid": "c9"}}]'),
    (1, '{"_id": {"$oid": 5}, "userName": "keyless", "active": true}'),
    (
        1,
        '{"_id": "plain", "a.b": {"$code": "x"}, "q\\"uote": [[1, [2.0]], [], {"$numberLong": "x"}]}',
    ),
    (
        2,
        ' {"userName" : "\\u0062o\\n", "_id": {"$oid": "c3"}, "UserName": "other", "riskScore": "42"}\n',
    ),
    (
        2,
        _make_customer_json(
            "c4",
            riskScore="high",
            active="yes",
            birthDate={"$date": {"$numberLong": "-1"}},
            accounts="none",
        ),
    ),
    (
        2,
        _make_customer_json(
            "c5",
            riskScore=41.0,
            active=1,
            birthDate={"$date": "2001-01-01T00:00:00"},
            tiers={"tierName": "x"},
        ),
    ),
    (
        2,
        _make_customer_json(
            "c6",
            riskScore=True,
            loyaltyPoints={"$numberLong": "9007199254740993"},
            accounts=[1, 5_000_000_000],
        ),
    ),
    (
        2,
        _make_customer_json(
            "c7",
            riskScore={"$numberDecimal": "4"},
            loyaltyPoints=1.5,
            address={"city": "", "geoPoint": {"lat": 3}},
        ),
    ),
    (
        2,
        _make_customer_json(
            "c7",
            riskScore="",
            tiers=[
                None,
                5,
                {"tierName": "jade", "benefits": ["a", "a", None]},
                {"benefits": 1},
            ],
        ),
    ),
    (
        5,
        _make_customer_json(
            "c1",
            riskScore="99999999999999999999",
            contactPrefs={"optIn": False},
            tiers=[],
            accounts=[4],
        ),
    ),
    (
        5,
        _make_customer_json(
            "c8",
            contactPrefs={"optIn": "no"},
            tiers=[
                {"since": {"$date": "2015-10-28T02:00:00Z"}},
                {"since": {"$date": "soon"}},
            ],
        ),
    ),
    (
        5,
        _make_customer_json(
            "ca",
            avatar={"$binary": {"base64": "AP8=", "subType": "00"}},
            lastSeen={"$timestamp": {"t": 5, "i": 1}},
        ),
    ),
    (
        5,
        _make_customer_json(
            "cb",
            alertRule={"$regularExpression": {"pattern": "^a", "options": "i"}},
            avatar={"$binary": {"base64": "!"}},
        ),
    ),
    (
        5,
        _make_customer_json(
            "cc",
            extraFields={
                "two": {"$oid": "a", "more": {"$oid": "b"}},
                "none": {},
                "tiny": 1e-5,
            },
        ),
    ),
    (1, _make_customer_json("c8", userName="arrived in an earlier batch")),
]

# (document key, batch, cursor value) tuples covering cursor ties, late-arriving rows, updates, nulls and a redelivery.
CURSOR_SCENARIO = [
    ("n", 1, None),
    ("a", 2, 5),
    ("b", 2, 6),
    ("b", 2, 6),
    ("m", 2, None),
    ("b", 3, 6),
    ("c", 3, 6),
    ("late", 3, 2),
    ("a", 3, 5),
    ("m", 3, None),
    ("b", 5, 6),
    ("c", 5, 6),
    ("a", 5, 6),
    ("late", 5, 2),
    ("tie", 5, 2),
    ("d", 6, 7),
    ("n", 6, 8),
    ("first", 6, 1),
    ("c", 6, None),
]


def _month_start(year: int, month: int | None):
    return month and utc(f"{year}-{month:02d}-01")


TEXTS = [None, "", ' two\r\nlines "quoted" \\ \u2028 é 😀 ']
LISTS = [None, [], ["Drama", None, "Drama"], ["drama"], ["Drama"]]
RATINGS = [(7.5, 100), None, (None, 99), (1.0, 500)]
REVIEWS = [
    None,
    [],
    [
        None,
        ("r", None, 5, "ok", ["x", None, "", "x"]),
        ("s", None, None, None, None),
        (None, None, 1, "", ["y"]),
    ],
]
HOSTS = [None, ("h", None, ["mail", "mail"])]
ADDRESSES = [("street", "town", (1.5, None)), None, (None, "town", None)]


def _pick_round_robin(index: int, *choices: list) -> list:
    return [values[index % len(values)] for values in choices]


def _make_comment(key: str, batch: int, month: int | None) -> tuple:
    return (
        key,
        batch,
        "m1",
        f"writer {batch}",
        *_pick_round_robin(batch, TEXTS[::-1], TEXTS),
        _month_start(2005, month),
    )


def _make_movie(key: str, batch: int, month: int | None) -> tuple:
    plot, genres, rating = _pick_round_robin(batch + len(key), TEXTS, LISTS, RATINGS)
    return (
        key,
        batch,
        key,
        1990 + batch,
        None,
        90,
        plot,
        genres,
        rating,
        _month_start(2016, month),
    )


def _make_listing(key: str, batch: int, month: int | None) -> tuple:
    return (
        key,
        batch,
        key,
        "NaN",
        *_pick_round_robin(batch, LISTS, HOSTS, ADDRESSES, REVIEWS),
        _month_start(2017, month),
    )


REQUEST_BODIES = {
    "ok.json": '{\n  "sensor_data": " a\\n"\n}',
    "renamed.json": '{"sensor_data": "", "filename": "other", "extra": 1}',
    "_hidden é.json": '{"sensor_data": "x"}',
    "null_name.json": '{"sensor_data": "x", "filename": null}',
    "number.json": '{"sensor_data": 5}',
    "case.json": '{"Sensor_Data": "x"}',
    "two.json": '{"sensor_data": "x"} {"sensor_data": "y"}',
    "list.json": '[{"sensor_data": "x"}]',
    "cut.json": '{"sensor_data": "x',
    "empty.json": "",
    "none.json": None,
    "loud.JSON": '{"sensor_data": "x"}',
}

COLLECTIONS = {
    "accounts": ACCOUNTS,
    "account_updates": ACCOUNT_UPDATES,
    "trade_buckets": TRADE_BUCKETS,
    "trade_updates": TRADE_UPDATES,
    "customer_export": [
        (line_id, batch_no, text)
        for line_id, (batch_no, text) in enumerate(CUSTOMER_LINES)
    ],
    "movie_comments": [_make_comment(*version) for version in CURSOR_SCENARIO],
    "movies": [_make_movie(*version) for version in CURSOR_SCENARIO],
    "listings": [_make_listing(*version) for version in CURSOR_SCENARIO],
    "request_files": [
        *(
            (name, 1, utc("2020-01-01"), True, body)
            for name, body in REQUEST_BODIES.items()
        ),
        ("folder.json", 1, utc("2020-01-01"), False, None),
        ("ok.json", 2, utc("2019-01-01"), True, REQUEST_BODIES["ok.json"]),
        ("cut.json", 2, utc("2020-01-01"), True, REQUEST_BODIES["ok.json"]),
        ("notes.txt", 4, utc("2020-01-01"), True, "only"),
        ("ok.json", 9, utc("2019-01-01"), True, REQUEST_BODIES["ok.json"]),
    ],
}
