"""Sample inputs small enough to verify by hand. All data, including the malformed lines, is synthetic."""

TEXT = [
    "Mango, mango; don't stop",
    "the - Metro eats the apple",
    "Été x_y 12345 the",
    "",
]

# Eight valid lines, covering an out-of-order line, a gap of exactly 1800 s, a long last session and two Saturdays.
LOG = [
    'a.example.org - - [01/Jul/1995:00:00:00 -0400] "GET /images/newspics/A.PNG HTTP/1.0" 200 10',
    'a.example.org - - [01/Jul/1995:00:10:00 -0400] "GET /images/newspics/sub/a.png HTTP/1.0" 304 0',
    'a.example.org - - [01/Jul/1995:01:00:00 -0400] "GET /logo.gif?v=1 HTTP/1.0" 404 -',
    'a.example.org - - [01/Jul/1995:00:40:00 -0400] "GET /logo.GIF HTTP/1.0" 200 5',
    'a.example.org - - [01/Jul/1995:01:20:00 -0400] "GET /images/newspics2/bjpg" 200 7',
    '10.0.0.1 - - [01/Jul/1995:23:50:00 -0400] "GET / HTTP/1.0" 200 1',
    '10.0.0.1 - guest [08/Jul/1995:12:00:00 -0400] "GET / HTTP/1.0" 200 1 "-" "agent"',
    '10.0.0.1 - - [08/Jul/1995:12:05:00 -0400] "GET / HTTP/1.0" 500 1',
    '10.0.0.1 - - [30/Feb/1995:12:05:00 -0400] "GET / HTTP/1.0" 200 1',
    "not a log line",
]
NAMED, NUMERIC = "a.example.org", "10.0.0.1"

PRICE_FILE = [
    "Date,Open,High,Low,Close,Volume",
    "2019-12-30,59,60.0,58,59.5,100",
    "2019-12-31,59,62.0,58,60.0,200",
    "2020-01-02,59,62.0,58,61.0,0",
    "2020-01-03,59,58.0,57,57.5,300",
]

# A parallel edge, a self-loop, the isolated vertex 7 and an edge to the unknown id 9.
VERTICES = list("1234567")
EDGES = [
    ("1", "2"),
    ("1", "2"),
    ("3", "2"),
    ("2", "2"),
    ("4", "5"),
    ("6", "5"),
    ("5", "9"),
]
