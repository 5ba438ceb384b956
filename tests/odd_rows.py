"""Edge-case rows for every table. All data, including the corrupted lines, is synthetic."""

from datetime import date, datetime, timedelta

from tests import examples
from tests.builders import timestamp_at, make_log_line

_NEW_YEAR = datetime(2023, 1, 1)


def _with_received_at(
    ts: datetime, line: str, delay_s: float = 60
) -> tuple[datetime, str]:
    return ts + timedelta(seconds=delay_s), line


_LOG = [
    *[_with_received_at(datetime(1995, 7, 8, 16), line) for line in examples.LOG],
    *[
        _with_received_at(
            timestamp_at(s), make_log_line("proxy", timestamp_at(s), f"/p{s % 3}.html")
        )
        for s in (0, 1799, 3599, 5400, 5400, 7000)
    ],
    *[
        _with_received_at(
            timestamp_at(0),
            make_log_line("proxy", timestamp_at(9), f"/{i % 2}/"),
            86400 * (i % 3),
        )
        for i in range(12)
    ],
    *[
        _with_received_at(
            _NEW_YEAR,
            make_log_line("Proxy", _NEW_YEAR + timedelta(minutes=m), "/É/?a=/"),
        )
        for m in (-20, -1, 10, 35)
    ],
    *[
        _with_received_at(
            timestamp_at(0),
            make_log_line("slow", timestamp_at(0), "/x.gif", 503),
            delay,
        )
        for delay in (-0.5, 3600, 3600.5, 3601)
    ],
    _with_received_at(
        timestamp_at(0),
        make_log_line(
            "999.1.2.3", timestamp_at(19800), "/IMAGES/newspics\\Q.JPG", 404, "+0530"
        ),
    ),
    _with_received_at(
        timestamp_at(0),
        make_log_line(
            "1.2.3.4 ", timestamp_at(-1800), "/images/newspics/q.jpg", 100, "-0030"
        ),
    ),
    _with_received_at(
        timestamp_at(0),
        make_log_line("::1", datetime(2024, 2, 29, 23, 59, 59), "/", 500),
    ),
    _with_received_at(
        timestamp_at(0), make_log_line("old", datetime(1969, 12, 31, 23, 40))
    ),
    _with_received_at(
        timestamp_at(0), make_log_line("old", datetime(1970, 1, 1, 0, 20))
    ),
    _with_received_at(
        timestamp_at(0),
        '﻿"q#[,\\ [x "y [01/jUL/2022:00:00:00 +0000] "post /a.html   HTTP/2  " 007 3000000000 z',
    ),
    _with_received_at(
        timestamp_at(0),
        'h - - [01/Jul/2022:00:00:00 +0000] "GET /a.html " 200 1234567890123456789',
    ),
    _with_received_at(
        timestamp_at(0), 'h - - [29/Feb/2023:00:00:00 +0000] "GET /" 200 1'
    ),
    _with_received_at(
        timestamp_at(0), 'h - - [1/Jul/2022:24:00:00 +0000] "GET /" 200 1'
    ),
    _with_received_at(timestamp_at(0), 'h - - [01/Jul/2022:00:00:00] "GET /" 200 1'),
    *[_with_received_at(timestamp_at(0), line) for line in ("", "", " \t ", " ")],
]

_TEXT = [
    *[("a.txt", line) for line in examples.TEXT],
    *[("b.txt", "café au lait, the café") for _ in range(7)],
    ("b.txt", "  two  spaces\tand wide　ones\x1fhere\u0085too "),
    ("c.txt", "𝒳𝒴𝒵𝒲𝒱 ｚ 𝒳 “curly” 东且 ǅ Kelvin ½ a|b"),
    ("c.txt", " ".join(f"w{i % 40}" for i in range(300))),
    ("d.txt", "?!"),
    ("e.txt", " "),
]

_PRICE_LINES = [
    *[("A", line) for line in examples.PRICE_FILE * 2],
    ("A", '"2019-12-30","1","","2.50","",""'),
    ("FLAT", "2020-01-02,5,5,5,5,1"),
    ("FLAT", "2020-01-09,5,5,5,5,999999999999999999"),
    ("a", "2020-02-29,,,,,"),
    *[
        ("BAD", line)
        for line in (
            "",
            "2021-02-29,1,1,1,1,1",
            "2021-1-2,1,1,1,1,1",
            "2021-01-02,1,1,1,1",
        )
    ],
    *[
        ("BAD", f"2021-01-02,1,{price},1,1,1")
        for price in ("NaN", '"1,200"', "1.", ".5", "-1", "1e3", " 1", '"1')
    ],
]

_PRICES = [
    *[("A", date(2019, 12, 30), 1.0, 70.0, 1.0, 59.0, 5) for _ in range(8)],
    ("A", date(2019, 12, 30), 1.0, 70.0, None, 60.0, None),
    ("A", None, None, 70.0, None, 10.0, 0),
    ("B", date(2019, 12, 30), None, 70.0, None, 0.0, 3_000_000_000),
    *[("FLAT", date(2020, 1, day), 0.1, 0.1, 0.1, 0.1, 7) for day in range(1, 8)],
    *[
        (
            "WAVE",
            date(2019, 12, 20) + timedelta(n),
            1.0,
            61.0 + n % 4,
            1.0,
            57.0 + n % 5,
            n,
        )
        for n in range(30)
    ],
    ("NOTHING", None, None, None, None, None, None),
]

_SPOKE_IDS = [f"s{i}" for i in range(8)]

TABLES = {
    "access_log": [
        (3 * i, f"web{i % 2}", *row) for i, row in enumerate(reversed(_LOG))
    ],
    "corpus_lines": [(5 * i - 7, *row) for i, row in enumerate(_TEXT)],
    "stock_csv_lines": [
        (i, f"{symbol}.csv", symbol, line)
        for i, (symbol, line) in enumerate(_PRICE_LINES)
    ],
    "stock_prices": _PRICES,
    "graph_vertices": [
        *[(vertex, f"v{vertex}") for vertex in examples.VERTICES + _SPOKE_IDS],
        *[
            ("1", None),
            ("1", ""),
            ("2", "v2"),
            ("07", None),
            ("", "blank"),
            (None, "lost"),
            ("𝒳", "x"),
            ("ｚ", "z"),
        ],
    ],
    "graph_edges": [
        *examples.EDGES,
        *[(spoke, "2") for spoke in _SPOKE_IDS],
        *[(spoke, "9") for spoke in _SPOKE_IDS],
        *[
            ("1", "3"),
            ("7", None),
            (None, "07"),
            (None, None),
            ("𝒳", "ｚ"),
            ("", ""),
            ("8", "8"),
        ],
    ],
    "vertex_file_lines": list(
        enumerate(
            ["9\tnine", "1\tx", "1\t", "07\t", '"q\t"t', "", "no tab", "a\tb\tc", "\tt"]
        )
    ),
    "edge_file_lines": list(
        enumerate(
            ["1\t2", "1\t07", "1\t07", '"q\t"q', "1 \t9", "1\t", "\t1", "1\t2\t3", ""]
        )
    ),
}
