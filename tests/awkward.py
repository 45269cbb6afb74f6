"""Small test tables of edge cases. All records and malformed lines are synthetic.

They satisfy only the invariants of the real tables: ids are non-null, and rows that share an id are exact duplicates.
"""

import math
import random
from datetime import date, datetime, timedelta

from blotter.schemas import INCIDENTS
from tests.support import code, make_csv_line

HOT_KEY_COPIES = 150

_CODES = ["0110"] * 5 + [
    "0820",
    "0820",
    "0486",
    "031A",
    "0929",
    "820",
    "31a",
    "0486 ",
    "9999",
    "",
    "null",
    "1 2",
    "é1",
]
_TEXTS = [
    "THEFT",
    "theft ",
    "",
    "SMALL, UNDER LIMIT",
    'SO-CALLED "DOORSTEP" KIND',
    "two\nlines\r\nand\ta tab",
    "café café Straße İSTANBUL ΟΔΟΣ двор 门口 😀 owner's ½ 12",
    "back\\slash %s",
    "word " * 2000,
]
_BLOCKS = ["001XX MAIN ST"] * 4 + [
    "001xx main st",
    "002XX OAK AVE",
    "003XX ELM ST",
    "004XX NO MIDPOINT",
    "ＡＢ",
    "😀",
    "",
]
_COORDINATES = [
    (41.85, -87.70),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-41.85, 92.3),
    (90.0, 180.0),
    (95.5, -200.0),
    (math.nan, -87.7),
    (41.9, math.inf),
    (-math.inf, math.nan),
    (None, -87.7),
    (41.9, None),
]
_PLANE_POINTS = [
    (0, 0),
    (0, 5),
    (-1, -1),
    (-1250, 250),
    (2**31 - 1, -(2**31)),
    (820_250, 1_310_250),
]

VALID_FIELDS = [
    {"occurred_on": "02/29/2020 12:00:00 AM", "updated_on": "12/31/1999 12:59:59 PM"},
    {"occurred_on": "03/11/2018 02:30:00 AM"},
    {"occurred_on": "10/10/1582 11:00:00 PM"},
    {
        "ward": "+7",
        "community_area": "-0",
        "x_coordinate": "2147483647",
        "y_coordinate": "-2147483648",
    },
    {"ward": '"000000000000012"'},
    {"latitude": " 4.185e1 ", "longitude": "-.5"},
    {"latitude": "+41.", "longitude": "-87"},
    {"arrest": "tomato", "domestic": "TRUE"},
    {
        "arrest": '""',
        "description": '""""',
        "block": '" padded "',
        "iucr": '"a ""b"", c"',
    },
    {"description": '"' + 'long, ""quoted"" ' * 3000 + '"'},
    {"location_text": "extra,fields,1"},
    {"description": "#   \u0085 \\ 😀"},
    {},
]
MALFORMED_FIELDS = [
    {"occurred_on": "02/30/2015 07:44:00 PM"},
    {"occurred_on": "03/18/2015"},
    {"occurred_on": "03/18/2015 07:44:00 pm"},
    {"occurred_on": "03/18/2015 00:44:00 AM", "updated_on": "03/18/2015 13:44:00 PM"},
    {"occurred_on": "3/18/2015 07:44:00 PM"},
    {"occurred_on": "01/01/0000 01:00:00 AM"},
    {"updated_on": "03/18/2015 07:44:60 PM"},
    {"ward": " 12", "community_area": "1.0", "occurred_year": "١٢"},
    {"ward": "12 "},
    {"x_coordinate": "2147483648", "y_coordinate": "-"},
    {"latitude": "NaN", "longitude": "Infinity"},
    {"latitude": "1e999", "longitude": "1.5d"},
    {"latitude": " ", "longitude": "0x1p3"},
]
MALFORMED_LINES = [
    " ",
    "1,2,3",
    "," * 20,
    make_csv_line(description='stray " quote'),
    make_csv_line(description='"left open'),
    make_csv_line(description='"closed" early'),
    make_csv_line(description=' "late start"'),
    make_csv_line() + ',extra"',
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    base_incidents = [
        _generate_incident(rng, str(number)) for number in range(900, 1200)
    ]
    hot_key_incident = {
        **base_incidents[0],
        "id": "hot",
        "iucr": "0110",
        "occurred_on": date(2020, 1, 5),
        "block": "001XX MAIN ST",
    }
    hot_key_incident |= {
        "latitude": 41.86,
        "longitude": -87.71,
        "x_coordinate": 820_000,
        "y_coordinate": 1_310_000,
    }
    incidents = (
        base_incidents
        + base_incidents[:20]
        + [hot_key_incident] * HOT_KEY_COPIES
        + [{"id": "bare"}, {"id": ""}]
    )
    incidents += [
        {**hot_key_incident, "id": f"misdated{year}", "occurred_on": date(year, 1, 1)}
        for year in (1900, 2999)
    ]
    rng.shuffle(incidents)
    lines = _generate_lines(rng)
    return {
        "incidents": incidents,
        "incident_updates": _generate_feed(
            rng, [*base_incidents, hot_key_incident, {"id": "bare"}]
        ),
        "offence_codes": [
            code("0110", True, "HOMICIDE", "THEFT"),
            code("0110", True, "HOMICIDE", "THEFT"),
            code("0820", True, "THEFT", "SMALL, UNDER LIMIT"),
            code("0820", True, "LARCENY", "OLD WORDING"),
            code("0486", False, "THEFT", "THEFT"),
            code("031A", True, "THEFT", ""),
            code("0929", False),
            code("0929", True),
            code("0102", False),
            code("0000", False, "", ""),
        ],
        "incident_lines": [
            {
                "line_id": number,
                "export_id": rng.choice([1, 1, 2, -3]),
                "line_text": text,
            }
            for number, text in enumerate(lines)
        ],
        "incident_files": _generate_files(rng, lines),
        "code_lines": [
            {"line_no": number, "line_text": text}
            for number, text in enumerate(_CODE_LINES)
        ],
        "street_blocks": [
            {
                "block": "001XX MAIN ST",
                "land_use": "SHOPS",
                "latitude": 41.855,
                "longitude": -87.705,
            },
            {"block": "002XX OAK AVE", "latitude": 41.85, "longitude": -87.7},
            {
                "block": "003XX ELM ST",
                "land_use": "PARK",
                "latitude": math.nan,
                "longitude": -87.7,
            },
            {"block": "004XX NO MIDPOINT", "latitude": 41.85},
            {"block": "", "land_use": "", "latitude": 0.0, "longitude": 0.0},
            {"block": "005XX UNUSED"},
        ],
        "stations": [
            {"station_id": 7, "latitude": 41.86, "longitude": -87.71},
            {"station_id": 3, "latitude": 41.86, "longitude": -87.71},
            {"station_id": -5, "latitude": 41.83, "longitude": -87.66},
            {"station_id": 2**40, "latitude": -30.0, "longitude": 140.0},
            {"station_id": 1, "latitude": math.nan, "longitude": -87.7},
            {"station_id": 2},
        ],
    }


_CODE_LINES = [
    "CODE,GROUP,WORDING,INDEX FLAG",
    "110,HOMICIDE,FIRST DEGREE,I",
    "110,HOMICIDE,FIRST DEGREE,I",
    '820,THEFT,"SMALL, UNDER LIMIT",i',
    "486,BATTERY, SIMPLE ,INDEX,REMARK",
    "9999,OTHER,NEW,N",
    "1 2,OTHER,SPACED,",
    '12345,OTHER,"A ""LONG"" CODE", I',
    ",,,",
    "",
    "31A,ROBBERY",
    '31A,ROBBERY,"CUT,I',
]


def _generate_incident(rng: random.Random, incident_id: str) -> dict:
    day = rng.choice(
        [date(2020, 1, 1), date(2022, 12, 20), date(2023, 12, 20), date(2019, 1, 10)]
    )
    day += timedelta(rng.randrange(45))
    stddev = rng.choice([0.002, 0.05])
    typical_point = (
        round(rng.gauss(41.85, stddev), 6),
        round(rng.gauss(-87.70, stddev), 6),
    )
    latitude, longitude = (
        rng.choice(_COORDINATES) if rng.random() < 0.1 else typical_point
    )
    x = int(rng.gauss(820_000, 4000))
    y = int(rng.gauss(1_310_000, 4000))
    x, y = rng.choice(_PLANE_POINTS) if rng.random() < 0.06 else (x, y)
    values = {
        "case_number": rng.choice(["HOT CASE", f"C{rng.randrange(100)}", ""]),
        "occurred_on": day,
        "block": rng.choice(_BLOCKS),
        "iucr": rng.choice(_CODES),
        "primary_type": rng.choice(_TEXTS[:3]),
        "description": rng.choice(_TEXTS),
        "location_description": rng.choice(_TEXTS[:6]),
        "arrest": rng.random() < 0.3,
        "domestic": rng.random() < 0.5,
        "beat": rng.choice(["0111", "111"]),
        "district": rng.choice(["007", "007", "007", "7", "012", ""]),
        "ward": rng.randrange(-2, 5),
        "community_area": rng.randrange(3),
        "fbi_code": rng.choice(["01", "02A"]),
        "x_coordinate": x,
        "y_coordinate": y,
        "occurred_year": day.year,
        "updated_on": date(2025, 1, rng.randrange(1, 5)),
        "latitude": latitude,
        "longitude": longitude,
        "location_text": f"({latitude}, {longitude})",
    }
    return {
        "id": incident_id,
        **{name: value for name, value in values.items() if rng.random() > 0.06},
    }


def _generate_feed(rng: random.Random, base_incidents: list[dict]) -> list[dict]:
    records = rng.sample(base_incidents, 60) + base_incidents[-2:]
    for _ in range(150):
        revision = _generate_incident(
            rng, rng.choice(["hot", str(rng.randrange(1170, 1230))])
        )
        records.append(
            revision
            if rng.random() < 0.7
            else {**rng.choice(base_incidents), "updated_on": date(2025, 2, 1)}
        )
    rng.shuffle(records)
    start = datetime(2025, 2, 25)
    deliveries = [
        {
            **record,
            "delivery_id": number - 5,
            "received_at": start + timedelta(hours=rng.randrange(0, 400, 2)),
        }
        for number, record in enumerate(records)
    ]
    deliveries += deliveries[:10] + deliveries[20:21] * 100
    rng.shuffle(deliveries)
    return deliveries


def _to_valid_csv_line(incident: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, date):
            return f"{value:%m/%d/%Y} {value.day % 12 + 1:02d}:15:00 {'AP'[value.day % 5 % 2]}M"
        if isinstance(value, str):
            return '"' + " ".join(value[:60].splitlines()).replace('"', '""') + '"'
        return str(value).lower()

    return make_csv_line(
        **{
            name: format_field(value)
            for name, value in incident.items()
            if value is not None
        }
    )


def _generate_lines(rng: random.Random) -> list[str]:
    valid_lines = [
        _to_valid_csv_line(_generate_incident(rng, f"L{number}"))
        for number in range(80)
    ]
    edge_case_lines = [
        make_csv_line(id=f"odd{number}", **fields)
        for number, fields in enumerate(VALID_FIELDS + MALFORMED_FIELDS)
    ]
    dedup_cases = [
        make_csv_line(id="twin", occurred_on="01/02/2020 01:00:00 AM", latitude="0"),
        make_csv_line(
            id='"twin"', occurred_on="01/02/2020 09:30:00 PM", latitude="-0.0"
        )
        + ",more",
        make_csv_line(id="twin", block="A"),
        make_csv_line(id="twin", iucr="A"),
        make_csv_line(),
    ]
    lines = (
        valid_lines
        + valid_lines[:1] * 50
        + edge_case_lines
        + dedup_cases
        + MALFORMED_LINES
        + ["", "", ",".join(INCIDENTS.names)]
    )
    lines += [make_csv_line(id=f"\ufeffmarked{number}") for number in range(40)]
    rng.shuffle(lines)
    return lines


def _generate_files(rng: random.Random, lines: list[str]) -> list[dict]:
    line1 = make_csv_line(id="1", location_text='"(1, 2)"')
    line2 = make_csv_line(id="2", location_text="end")
    texts = [
        "",
        "",
        "\n\n",
        "\r\n",
        "\r",
        line1,
        line1,
        f"{line1}\n",
        f"{line1}\r\n{line2}\r\n\r\n",
        f"\n{line1}\n\n{line2}\n\n",
    ]
    texts += [
        f"{line1}\r",
        f"{line2}\r",
        f"{line2}\r\r\n",
        f"{line2}\r{line2}",
        "\n".join(lines),
        f"{line2}\n" * 2500,
    ]
    texts += ["\n".join(rng.sample(lines, 3)) for _ in range(10)]
    return [
        {
            "file_id": number - 2,
            "delivered_at": datetime(2019 + number % 2, 1, 1),
            "file_text": text,
        }
        for number, text in enumerate(texts)
    ]
