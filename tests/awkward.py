"""Small synthetic test extracts covering every data quality issue the real ones can have.

The data is skewed: one member has a third of the postings, and nearly every user rates one item.
"""

import random
from datetime import datetime, timedelta

HOUSE_ACCOUNT = 7
BRANDS = [
    "ASTER",
    "Aster ",
    "BIRCH",
    "CEDAR",
    "ÉRABLE",
    "🍁",
    "ｚ",
    "",
    "FIR",
    "GUM",
    "HAZEL",
]

RULES = [
    (10, "escape", r"\\d", ""),
    (20, "punctuation", r"[-#'\\._/]", ""),
    (30, "token", "( ON | MB|LAKETON)", ""),
    (40, "alias", "MEGA-MART", "MEGA"),
    (50, "spaces", " +", " "),
    (60, "alias", "BEANS.+|BEAN", "BEANS"),
    (70, "alias", ".+ KIOSK", "KIOSK"),
    (80, "alias", r"DOLLAR\s\d+", r"$1 \ STORE"),
    (90, "alias", "SAME", "SAME"),
]

DESCRIPTIONS = [
    None,
    "",
    " ",
    "NA",
    "BEANS",
    "BEAN'S #12 LAKETON ON ",
    "MEGA-MART   44",
    "12 MAIN KIOSK 3 KIOSK\nSIDE KIOSK",
    "DOLLAR\t5 ٣",
    'SAY "HI", \\d 🙂',
    "SAME",
    "X" * 3000 + " KIOSK",
    "DINE Points Earned DINE Points Earned x",
]

# Deliberately malformed lines, mixed with valid ones.
POSTING_LINES = [
    "1,10,0,1201,PLAIN,2025-01-02 03:04:05",
    "1,10,0,1201,PLAIN,2025-01-02 03:04:05",
    '"2","-7",NA,"NA","A, ""B"" \\ \t🙂 ",""',
    ",,,,,",
    "",
    " ",
    '3,1,0,1,"open,2025-01-02 03:04:05',
    '3,1,0,1,in"side,2025-01-02 03:04:05',
    '3,1,0,1,"closed"late,2025-01-02 03:04:05',
    "3,1,0,1,short",
    "x,1,0,1,long,2025-01-02 03:04:05,0",
    " 4,+1,0,1,padded,2025-01-02 03:04:05",
    "4,+1,0,1,signed,2025-01-02 03:04:05",
    "4,1.0,0,1,decimal,2025-01-02 03:04:05",
    "4,1,٣,1,other digits,2025-01-02 03:04:05",
    "-9223372036854775808,007,-0,2147483647,limits,2024-02-29 23:59:59",
    "9223372036854775808,1,0,1,too large,2025-01-02 03:04:05",
    "5,1,0,2147483648,too large,2025-01-02 03:04:05",
    "5,1,0,1,no such day,2025-02-29 00:00:00",
    "5,1,0,1,no such hour,2025-01-01 24:00:00",
    "5,1,0,1,no such second,2025-01-01 23:59:60",
    "5,1,0,1,no such year,0000-01-01 00:00:00",
    "5,1,0,1,other format,2025-01-01T00:00:00",
    "5,1,0,1,clocks go forward,2025-03-09 02:30:00",
    '6,1,0,1,"' + 'long ""text"", ' * 2000 + '",NA',
    "member_id,points,source_id,point_type_id,description,point_ts",
]

TRIPLET_LINES = [
    *("1 2 3.5", "1 2 3.5", "NA NA NA", "-1 2 -1e-3", "9007199254740993 2 4"),
    *(
        "",
        "1 2",
        "1  2",
        "1 2 ",
        " 1 2 3",
        "1 2 3 4",
        "1 2 3,5",
        "1 2 3.",
        "1 2 .5",
        "1 2 NaN",
    ),
    *("1 2 1e999", "1 2 3d", '"1" 2 3', "1\t2\t3"),
]

FILES = {
    ("points", "p 1+%20=é.csv"): [POSTING_LINES[-1], *POSTING_LINES],
    ("points", "_p2.csv"): [POSTING_LINES[-1], *POSTING_LINES[:5]],
    ("points", "007"): [POSTING_LINES[-1]],
    ("triplets", "t.txt"): TRIPLET_LINES,
    ("enrollment", "e.csv"): [
        "member_id,account_close_key,is_bns,is_vcl,is_prepaid",
        *(
            "1,0,TRUE,false,NA",
            "x,closed,?,tRuE,1",
            "2,3000000000, true,TRUE,",
            "3,0,yes,FALSE,t",
        ),
        *("4,0,TRUE", '"5,0,TRUE,TRUE,TRUE', ""),
    ],
    ("locations", "b.csv"): ["code,brand", "1,LATE", "2,B", "x,C", "1,2,3"],
    ("locations", "B.csv"): [
        '"location, code",brand_code,earn_rate,opened,unused',
        *("1,NA,1,2020-01-01 00:00:00,", "01,A,0.5,NA,", ",A,99999999999999999999,,NA"),
    ],
    ("balance", "only header.csv"): ["member_id,member_id,"],
    ("notes", "n.csv"): ["note", "", '""', "text"],
}


def make_edge_case_rows(seed=1):
    """Generate edge-case rows for `support.write_extracts`."""
    rng = random.Random(seed)
    members = [-3, *range(1, 60), 2**40]

    def random_flag():
        return rng.random() < 0.85

    def add_nulls_and_duplicates(rows, n_protected=0):
        """Randomly null out values, except in the last `n_protected` columns, and duplicate rows."""
        rows_with_nulls = [
            tuple(
                (
                    None
                    if index < len(row) - n_protected and rng.random() < 0.02
                    else value
                )
                for index, value in enumerate(row)
            )
            for row in rows
        ]
        return rows_with_nulls + rng.sample(rows_with_nulls, len(rows) // 15)

    def make_member_rows(make_values):
        rows = [(member, *make_values()) for member in members + rng.sample(members, 6)]
        return add_nulls_and_duplicates(rows)

    def make_posting(member):
        point_ts = datetime(2024, 11, 1) + timedelta(
            hours=rng.randrange(0, 24 * 420, 12)
        )
        load_date = point_ts.date() + timedelta(days=rng.choice([0, 1, 2, 3, 70]))
        points = rng.choice([5, 5, 5, 9, 20, 0, -5, 2**33])
        if rng.random() < 0.1 + 0.5 * (member % 3 == 0):
            outlet = rng.randrange(1, 26)
            return (
                member,
                points,
                outlet,
                1282,
                point_ts,
                "DINE Points Earned",
                load_date,
            )
        long_tail_name = f"SHOP {rng.choice('ABC')} {rng.randrange(70)}"
        return (
            member,
            points,
            0,
            1201,
            point_ts,
            rng.choice([*DESCRIPTIONS, long_tail_name, long_tail_name]),
            load_date,
        )

    posting_members = [
        member for member in members for _ in range(rng.choice([0, 3, 12, 25, 170]))
    ]
    postings = add_nulls_and_duplicates(
        [
            make_posting(m)
            for m in posting_members
            + [HOUSE_ACCOUNT] * (len(posting_members) // 2)
            + [999]
        ],
        1,
    )
    postings += [
        (*row[:-1], row[-1] + timedelta(days=45)) for row in rng.sample(postings, 200)
    ]

    outlets = [
        (code, rng.choice(BRANDS), f"Outlet {code}", "Laketon") for code in range(1, 24)
    ]
    locations = add_nulls_and_duplicates(outlets)
    locations += [
        (3, None, None, None),
        (None, "FIR", "", ""),
        (4, "LATE", "Moved", "Hilltop"),
    ]
    notes = [
        None,
        "",
        "NA",
        ' a, "b" \\',
        "line\nfeed",
        "return\r",
        "both\r\nends",
        '"',
        "#\t🙂",
    ]
    triplets = [
        (user, item, 4.1 if user % 9 == 0 else rng.choice([0.0, 2.5, 5.0, 7.25, 10.0]))
        for user in members
        for item in {
            2**35,
            *rng.sample(range(-2, 25), rng.choice([0, 1, 2, 4, 12, 27])),
        }
    ]
    status = [
        (
            member,
            period,
            random_flag(),
            random_flag(),
            random_flag(),
            random_flag() and period != 202508,
        )
        for member in members
        for period in (202505, 202508, 202509, 202512)
    ]
    return {
        "point_postings": postings,
        "account_balance": [
            (HOUSE_ACCOUNT, 0),
            *make_member_rows(lambda: [rng.randrange(-9, 99)]),
        ],
        "enrollment": make_member_rows(
            lambda: (0, not random_flag(), random_flag(), random_flag())
        ),
        "member_attributes": make_member_rows(
            lambda: (random_flag(), random_flag(), 1, rng.randrange(3))
        ),
        "customer_detail": make_member_rows(
            lambda: (" Name", "a", rng.choice("XY"), rng.choice(notes))
        ),
        "quality_activity": [
            (HOUSE_ACCOUNT, 202512, True, True, True, True),
            *add_nulls_and_duplicates(status),
        ],
        "partner_locations": [(3 * index, *row) for index, row in enumerate(locations)][
            ::-1
        ],
        "merchant_rules": RULES[::-1],
        "rating_triplets": [
            *add_nulls_and_duplicates(triplets),
            (1, 1, float("nan")),
            (77, 1, float("-inf")),
        ],
        "extract_lines": [
            (file_name, 2 * index + 3, extract_name, line)
            for (extract_name, file_name), lines in FILES.items()
            for index, line in enumerate(lines)
        ][::-1],
    }
