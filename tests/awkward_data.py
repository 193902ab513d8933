"""A small registry in which nearly every value is an edge case.

All data is synthetic, and much of it is deliberately malformed.
"""

import random
from datetime import datetime, timedelta

from carecensus.schema import ADDRESS_COLUMNS, DATE_COLUMNS
from carecensus.sources.csv_lines import REGISTRY_HEADERS
from tests.support import make_line_rows, provider

TAXONOMY = [
    ("207R", "Physicians", "Internal Medicine"),
    ("207R", "Physicians", "Internal Medicine"),
    ("207RC", "Physicians", "Internal Medicine"),
    ("207Q", "Physicians", "Family Medicine"),
    ("207Q", "Trainees", None),
    ("208A", "Physicians", 'Surgery, "General" '),
    ("208B", "Physicians", None),
    ("208C", "Other", "internal medicine"),
    ("208D", None, ""),
    ("208E", "Physicians", "\U0001fa7a Care"),
    ("208E", "Physicians", "\uff23are"),
    ("103T", "Mind Care", "Psychologist"),
    ("103TA", "Mind Care", "Psychologist"),
    ("103TA", "Mind Care", "Therapist"),
    ("103TB", "Mind Care", "Counselor"),
    ("103W", "Mind Care", "Psychologist"),
    ("3902", "Physicians", "Student"),
]
CODES = [code for code, _, _ in TAXONOMY] + ["20X", "", " 207R", "103t", None, None]
STATES = ["FL", "CA", "TX", "FL", "CA", "NY"] * 3 + [
    None,
    "",
    " ",
    "fl",
    "FL ",
    "F.L.",
    "Florida (FL)",
    "NULL",
    "APO, AP",
    'A "B"',
    "C\\",
    "#1",
    "TWO\nLINES",
    "--",
    "É",
    "\uff21",
    "\U0001f5fa",
]
STREETS = [
    None,
    "",
    "1",
    "AAA",
    "aaa",
    "AAAA",
    "1 MAIN ST",
    "1 Main Street",
    " 1  MAIN ST.",
    "11 MAIN ST",
    "1 MAIN\tSTREET",
    "STREET STREET",
    "2 ÉTOILE ROAD",
    "2 éTOILE ROAD",
    ".,#",
    "3 \U0001f3e5\U0001f3e5 DRIVE",
    "3 \U0001f3e5\U0001f3e5 DRIVE ",
    '4 "OAK" AVENUE\\',
]
BAD_DATES = [
    "",
    " ",
    "02/30/2017",
    "13/01/2017",
    "0/1/2017",
    "3/1/17",
    " 03/01/2017",
    "03/01/2017 ",
    "03/01/2017\n",
    "2017-03-01",
    "\u0663/1/2017",
    "001/01/2017",
    "01/01/0000",
    "2/29/2015",
    "42795",
]
GOOD_DATES = [
    "02/28/2017",
    "3/1/2017",
    "03/01/2017",
    "03/12/2017",
    "3/13/2017",
    "04/11/2017",
    "05/01/2017",
    "05/02/2017",
    "05/07/2017",
    "05/08/2017",
    "05/31/2017",
    "06/01/2017",
    "10/31/2017",
    "11/01/2017",
    "2/29/2016",
    "02/01/2017",
    "05/23/2005",
    "04/30/2005",
    "10/10/1582",
    "01/01/0001",
    "12/31/9999",
]
PHONES = [
    None,
    "",
    "0000000000",
    "555",
    "0100000001",
    "(010) 000-0001",
    "0100000002",
    "01000000023",
]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    npis = [f"{3_000_000_000 + i}" for i in range(size - 3)] + ["", "12", "3000000001 "]
    addresses = [_generate_address(rng) for _ in range(size // 4)] + [
        dict.fromkeys(ADDRESS_COLUMNS)
    ] * 5
    addresses += [{**addresses[0], "address_line1": "9 CROWDED RD", "state": "FL"}] * (
        size // 8
    )

    def make_record(npi: str) -> dict:
        return provider(
            npi,
            *rng.choices(CODES, k=rng.choice([0, 1, 1, 2, 3, 15])),
            **rng.choice(addresses),
            **{column: _date(rng) for column in DATE_COLUMNS},
            entity_type=rng.choice(["1", "1", "2", None]),
            replacement_npi=rng.choice([None, None, rng.choice(npis[:40] + ["gone"])]),
            last_name=rng.choice(
                [None, "", "-", "VELMORA", "Velmora", "VELMRA", "O'TANNIK"]
            ),
            first_name=rng.choice([None, "", "J", "JORVIN", "JELKA"]),
            credential=rng.choice([None, "MD", "M.D.", "RN"]),
            phone=rng.choice(PHONES + [None] * 40),
        )

    providers = [make_record(npi) for npi in npis]
    providers[0]["replacement_npi"] = npis[0]
    return {
        "providers": providers,
        "taxonomy": [
            dict(zip(("code", "category", "classification"), row)) for row in TAXONOMY
        ],
        "provider_updates": _generate_updates(rng, npis, make_record),
        "deactivations": _generate_deactivation_report(rng, npis),
        "registry_lines": _generate_registry_lines(rng, providers),
        "taxonomy_lines": _generate_taxonomy_lines(),
        "state_names": [
            {"state_code": code, "state_name": name}
            for code, name in [
                ("FL", "FLORIDA"),
                ("CA", "CALIFORNIA"),
                ("WY", "--"),
                ("ZZ", "F L"),
            ]
        ],
    }


def _generate_address(rng: random.Random) -> dict:
    choices = (
        STREETS,
        [None, None, "", "STE 2", "# Suite 2", "x, " * 900],
        [None, "", "ALDER", "ALDER", "ALDER", "alder"],
        STATES,
        [None, "01234", "012345678", "1234", "0123 4-5"],
        [None, None, "US", "us", "", "XB"],
    )
    return {
        column: rng.choice(values) for column, values in zip(ADDRESS_COLUMNS, choices)
    }


def _date(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choice([[None], GOOD_DATES, GOOD_DATES, GOOD_DATES, BAD_DATES])
    )


def _generate_updates(rng: random.Random, npis: list[str], make_record) -> list[dict]:
    """Generate skewed updates (about a third for one provider) spanning the end of daylight saving."""
    npi_pool = npis[:90] + ["new-1", "new-2"] * 5 + [npis[1]] * 50
    updates = []
    for update_id in rng.sample(range(-50, 10_000), len(npis)):
        changed_at = datetime(2017, 11, 3) + timedelta(hours=6 * rng.randrange(16))
        delay = rng.choice([0, 86_400, 86_400.000001, 40 * 86_400, -60])
        timestamps = {
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(seconds=delay),
        }
        updates.append(
            {"update_id": update_id, **timestamps, **make_record(rng.choice(npi_pool))}
        )
    return updates + rng.choices(updates, k=30) + [updates[0]] * 20


def _generate_deactivation_report(rng: random.Random, npis: list[str]) -> list[dict]:
    npi_formats = [
        "{}",
        "{}",
        "{}",
        " {} ",
        "{}.0",
        " {}.0 ",
        "{}.0.0",
        "{} .0",
        "\t{}",
        "{}\n",
        "9{}",
    ]
    npi_pool = npis + ["9999999999"] * 10 + [npis[2]] * 100
    report = [
        {
            "npi": rng.choice(npi_formats).format(rng.choice(npi_pool)),
            "deactivation_date": _date(rng),
        }
        for _ in npis
    ]
    return report + report[:20] + [{}, {"npi": "NPI"}, {"npi": "3.00E+09"}]


def _generate_registry_lines(rng: random.Random, providers: list[dict]) -> list[dict]:
    def format_csv_line(values, quote_all: bool) -> str:
        texts = [(value or "").replace("\n", " ") for value in values]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            q if quote_all or {*t} & {*'",'} else t for t, q in zip(texts, quoted)
        )

    def generate_csv_lines(quote_all: bool, num_dropped_columns: int) -> list[str]:
        columns = rng.sample(
            list(REGISTRY_HEADERS), len(REGISTRY_HEADERS) - num_dropped_columns
        )
        header = [
            *(REGISTRY_HEADERS[column] for column in columns),
            "NPI",
            "",
            "Notes, other",
        ]
        body = [
            format_csv_line([*map(row.get, columns), "second", None, "x"], quote_all)
            for row in rng.choices(providers, k=len(providers) // 3)
        ]
        body += [
            "",
            " ",
            '""',
            ",",
            "1",
            '"cut',
            'a"b',
            '"a"b',
            ' "a"',
            '"a" ,b',
            body[0] + ",,y",
        ]
        rng.shuffle(body)
        return [format_csv_line(header, quote_all), *body]

    return [
        *make_line_rows("quoted.csv", generate_csv_lines(True, 0)),
        *make_line_rows("plain.csv", generate_csv_lines(False, 0)),
        *make_line_rows("narrow.csv", generate_csv_lines(False, 4)),
        *make_line_rows("header_only.csv", ["NPI"]),
        *make_line_rows("empty_header.csv", ["", "1", ""]),
        *make_line_rows("bad_header.csv", ['"NPI', "1", '"2']),
        *make_line_rows("no_header.csv", ["NPI", "1"], first=2),
        *make_line_rows("blank_header.csv", ['""', "1"]),
    ]


def _generate_taxonomy_lines() -> list[dict]:
    return make_line_rows(
        "next.csv",
        [
            'Notes,"Code",Classification,Code',
            ",207R,Internal Medicine,ignored",
            ',207RC,"Cardiology, ""Adult"""',
            ",207Q,General Practice",
            ",207Q,",
            ',208B,""',
            ",20X, Padded ",
            ",3902,Student",
            ",,No code",
            "",
            ',208A,"cut',
        ],
    )
