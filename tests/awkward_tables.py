"""Small input tables covering edge cases and boundary values. All names, addresses and corrupted text are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# Lengths are measured in code points; this emoji is one code point but two UTF-16 code units.
EMOJI = "\U0001f600"
NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "",
    None,
    'O"Neil',
    "Žøl",
    EMOJI * 255,
    "n" * 255 + " ",
    "n" * 256,
]
PLACES = [
    "North",
    "north",
    " North",
    "",
    None,
    "\uffee",
    EMOJI,
    EMOJI * 100,
    "p" * 100 + " ",
]
DAYS = [
    *(
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2020, 2, 29),
        date(2020, 3, 1),
        date(2020, 6, 15),
    ),
    *(
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2021, 2, 28),
        date(2021, 6, 1),
        date(2022, 10, 1),
    ),
    *(
        date(2023, 11, 14),
        date(2023, 11, 15),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 15),
    ),
    *(date(2024, 1, 16), date(2024, 12, 31), date(2025, 1, 1), date(1500, 2, 28), None),
]
QUANTITIES = [
    *(1.0, 2.0, 0.5, 1.5, 2.5, -0.5, -2.5, 0.49999999999999994, None, 1e300),
    *(
        2147483647.4,
        2147483647.5,
        -2147483648.5,
        -2147483648.6,
        float("nan"),
        float("inf"),
        float("-inf"),
    ),
]
NEW_PRICES = [
    "1.005",
    "-1.005",
    "2.0049",
    "99999999.9949",
    "99999999.995",
    "-99999999.995",
    "0",
    "12.5",
    None,
]
TIMES = [
    *(
        "2024-01-31 23:59:59.9999999+03:00",
        "2024-02-12T19:22:46Z",
        "2024-02-12 19:22:46",
        "2024-02-29",
    ),
    *(
        "2024-03-10 02:30",
        "2024-04-30T23:59-09:30",
        "2024-05-01 00:00:00.5",
        "2024-06-30 12:00:00.000001",
    ),
    *("2024-01-01T00:00", "2024-01-15", "2024-11-03 01:30:00"),
]
INVALID_TIMES = [
    *(
        None,
        "",
        " \t",
        "\u2003",
        "2024",
        "2024-2-1",
        " 2024-01-19 ",
        "2024-01-19\n",
        "2023-02-29",
        "0000-01-01",
    ),
    *(
        "2024-01-01 24:00",
        "2024-01-01 10:60",
        "2024-01-01 10:00:60",
        "2024-01-01 10",
        "2024-01-01Z",
    ),
    *(
        "2024-01-01 10:00:00.",
        "2024-01-01  10:00",
        "2024-01-01t10:00",
        "2024-01-01 10:00+0300",
        "07.01.2024 16:48",
    ),
    *("2024-01-01 10:00+24:00", "２０２４-01-01"),
]

# Candidate values for each claim key, as raw JSON text.
CLAIM_DATES = [
    *(
        '"01.01.2024"',
        '"03.01.2024"',
        '"04.01.2024"',
        '"29.02.2024"',
        '"16.08.2023"',
        '"17.08.2023"',
        '"02.07.2024"',
    ),
    *(
        '"12.02.2024"',
        '"13.02.2024"',
        '"05.10.1582"',
        '"31.12.2016"',
        r'"\u00301.05.2024"',
        '""',
        "null",
        '" "',
    ),
    *(
        '"2016-12-10"',
        '"32.01.2022"',
        '"01.13.2022"',
        '" 05.06.2021"',
        '"1.1.2020"',
        r'"01.01.2020\n"',
        "20200101",
    ),
]
AMOUNTS = [
    *(
        "0",
        "-0.0",
        "500",
        "10000",
        "9999.99",
        "1.005",
        "2.675",
        "38e2",
        "1.5E7",
        "-12",
        "-3",
        '"-12.50"',
        '"14154"',
    ),
    *(
        '""',
        "null",
        '"38e2"',
        '"12 500"',
        '"830,5"',
        '" 5"',
        '"5."',
        '"NaN"',
        "true",
        "[1]",
        '{"a": 1, "a": 2}',
    ),
]
CLAIM_VALUES = {
    "claim_id": [
        "7",
        '"7"',
        '"007"',
        '"R-1"',
        "1.5",
        '"1.5"',
        "true",
        '"true"',
        '""',
        "null",
        "-5",
        "9" * 25,
    ],
    "claim_date": CLAIM_DATES,
    "contract_date": CLAIM_DATES,
    "bank": [
        '"K01"',
        '"K01"',
        '"K02 "',
        '"LIZ"',
        '"liz"',
        '"LOM"',
        '"MKO"',
        '"SUG"',
        "42",
        '""',
        r'"\u00a0\t"',
        "[]",
    ],
    "summa": AMOUNTS,
    "loan_summa": AMOUNTS,
}
RARE_VALUES = {
    "note": [
        r'"said \"no\", twice"',
        r'"c:\\"',
        r'"a\\\"b"',
        '"see {7}, [b]"',
        r'"one\ntwo"',
        f'"{EMOJI} é"',
    ],
    "collateral": ['{"valued": "31.04.2020", "kind": " van"}', '["31.02.2020", null]'],
    "Bank": ['"K09"'],
    " bank": ['"K08"'],
    "end": ["true", "24.0"],
    "": ["false"],
    "a.b`c": ["1"],
    "id": ["3"],
}
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " \t",
        "\u00a0\u2003\u0085",
        "[]",
        " [ ] ",
        "{}",
        "[{}]",
        '\n{"claim_id": 1}\r\n',
    ),
    *(
        "null",
        "0",
        '"no record"',
        '""',
        "[null]",
        "[{}, 2]",
        '[{}, ""]',
        "[[]]",
        "[[{}]]",
        "[{",
        "[{}",
        "{} x",
    ),
    *(
        "[{}] end",
        "[{}]]",
        "[{}],[{}]",
        "{},{}",
        "{}]",
        "{}],[{}",
        '[{}],[{"end":true}]]}',
        '[{}]],"x":[[{}]',
    ),
    *(
        "[{},]",
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": -Infinity}',
        '{"a": 01}',
        '{"a": +1}',
    ),
    *(
        '{"a": .5}',
        '{"a": "\t"}',
        r'{"a": "\x"}',
        r'{"bank": "a\x, "b": 1}',
        "{} // note",
        "\ufeff{}",
        "{}\u00a0",
    ),
    *(
        '{"a": "31.02.2024"}',
        '[{}, {"claim_date": "29.02.2023"}]',
        '{"a": "00.05.2022"}',
        '{"a": "01.01.0000"}',
    ),
    *(
        '{"a": "29.02.1900"}',
        '{"a": "29.02.2000"}',
        '{"a": "31.11.2020"}',
        r'{"a": "31\u002e04.2020"}',
    ),
    *(
        r'{"a": "\u00331.06.2020"}',
        '{"a": "30.02.2022", "a": 1}',
        '{"a": 1, "a": "30.02.2022"}',
        '{"31.09.2020": 1}',
    ),
    *('{"bank": "LIZ", "bank": null}', r'{"b\u0061nk": "K01", "bank": "K02"}'),
]
EDGE_CASE_LINES = [
    *(
        "",
        " \t",
        "id,application_date,contracts",
        '"id","application_date","contracts"',
        "1",
        "2,",
        "3,2024-01-01",
    ),
    *(
        "4.0,,",
        "5.00,,[]",
        "6.5,,",
        "7.,,",
        ",,",
        "pending,,",
        " 8,,",
        "1e3,,",
        "-9,,",
        "0010,,",
        '"11","",""',
    ),
    *(
        "9223372036854775807,,",
        "9223372036854775808,,",
        "12,,,",
        "13,,[],branch 4",
        '14,,"[{',
        '15,,"[]"x',
    ),
    *(
        '16,,{"a": 1}',
        '17,,"{"a": 1}"',
        '18, "2024-01-01",',
        '19,"a,b","c,d"',
        '20,,""""',
        "#21,,",
        "22,,\\",
    ),
]


def random_claims_json(rng):
    """Generate a random claim history as well-formed JSON."""

    def random_claim():
        values = {
            key: rng.choice(options)
            for key, options in CLAIM_VALUES.items()
            if rng.random() < 0.93
        }
        if rng.random() < 0.9:
            values["claim_id"] = str(rng.randrange(100, 2500))
        pairs = [
            *values.items(),
            *(
                (key, rng.choice(v))
                for key, v in RARE_VALUES.items()
                if rng.random() < 0.08
            ),
        ]
        if rng.random() < 0.1:
            pairs.insert(0, ("bank", '"LIZ"'))
        return (
            "{" + ", ".join(f"{json.dumps(key)}: {value}" for key, value in pairs) + "}"
        )

    claims = [
        random_claim() for _ in range(rng.choice([1, 1, 2, 3, 3, 4, 5, 6, 6, 6, 40]))
    ]
    claims += rng.sample(claims, rng.choice([0, 0, 1]))
    return (
        claims[0]
        if len(claims) == 1 and rng.random() < 0.5
        else "[" + ", ".join(claims) + "]"
    )


def format_csv_line(*fields):
    """Format fields as a CSV line, quoting them where needed."""
    texts = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
        for text in texts
    )


def build(seed=1):
    """Generate all input tables as shuffled lists of tuples. In skewed columns, a hot key has about 1/3 of the rows."""
    rng = random.Random(seed)
    pick = rng.choice

    def skewed_key(count, nullable=True):
        return (
            1
            if rng.random() < 1 / 3
            else pick([*range(-1, count), *([None] if nullable else [])])
        )

    def random_ts():
        day = pick([day for day in DAYS if day and day.year > 2000])
        return datetime(day.year, day.month, day.day) + timedelta(
            microseconds=pick([0, 0, 1, -1])
        )

    def add_random_days(day):
        return day and day + timedelta(pick([-1, 0, 1, 5, 10, 11, 40]))

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def random_application():
        time = pick(TIMES) if rng.random() < 0.85 else pick(INVALID_TIMES)
        return skewed_key(400, nullable=False), time, random_claims_json(rng)

    def to_decimal(text):
        return text and Decimal(text)

    prices = ["10.00", "10.00", "0.00", "0.01", "99999999.99", "3.33", None]
    quantities = [1, 1, 2, 3, 0, -1, None, 2147483647]
    sales = [
        (
            skewed_key(300, nullable=False),
            skewed_key(45),
            skewed_key(20),
            pick(DAYS),
            pick(quantities),
        )
        for _ in range(400)
    ]
    shipments = [
        (sale[0], add_random_days(sale[3])) for sale in rng.sample(sales, 300)
    ] + [(9999, DAYS[0]), (5, None)]
    applications = [random_application() for _ in range(250)]
    applications += [
        (500 + n, pick(TIMES), cell) for n, cell in enumerate(EDGE_CASE_CELLS)
    ]
    applications += [(700 + n, time, None) for n, time in enumerate(INVALID_TIMES)]
    lines = [format_csv_line(*row) for row in applications[150:]] + EDGE_CASE_LINES
    lines = [line for line in with_duplicates(lines) if not set(line) & set("\r\n")]
    tables = {
        "customers": [
            (n, pick(NAMES), pick(NAMES), pick(PLACES)) for n in range(0, 60) if n % 7
        ],
        "products": [
            (n, pick(NAMES[:8]), to_decimal(pick(prices)), pick(PLACES))
            for n in range(1, 18)
        ],
        "sales_transactions": with_duplicates(sales),
        "shipping_details": with_duplicates(
            [(*row, pick(NAMES), pick(PLACES), pick(PLACES)) for row in shipments]
        ),
        "sales_staging": with_duplicates(
            [
                (
                    3 * n,
                    random_ts(),
                    skewed_key(45),
                    skewed_key(20),
                    pick([random_ts(), None]),
                    pick(QUANTITIES),
                )
                for n in range(-5, 150)
            ]
        ),
        "customer_updates": with_duplicates(
            [
                (
                    n,
                    skewed_key(30),
                    random_ts(),
                    pick(NAMES[3:5]),
                    pick(NAMES[3:5] * 4 + NAMES),
                    None,
                )
                for n in range(300)
            ]
        ),
        "product_updates": with_duplicates(
            [
                (
                    n,
                    skewed_key(20),
                    random_ts(),
                    pick(NAMES),
                    to_decimal(pick(NEW_PRICES)),
                    pick(PLACES),
                )
                for n in range(200)
            ]
        ),
        "applications": [
            (2 * n - 9, *row) for n, row in enumerate(with_duplicates(applications))
        ],
        "application_lines": [
            (3 * n - 200, pick(["b.csv", "B.csv", "a 1.csv"]), text)
            for n, text in enumerate(lines)
        ],
        "loan_outcomes": [
            (n, pick([0, 0, 1, 1, None, 2])) for n in range(0, 560) if n % 9
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
