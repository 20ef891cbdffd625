"""Small input tables of edge-case rows. All data, including the malformed files, is synthetic."""

import random
from datetime import datetime, timedelta

KEYS = [
    None,
    "",
    "TT1",
    " tt1",
    "tt1 ",
    "tt10",
    "tt9",
    "ttﬁ",
    "tt🌙",
    "nm1",
    *(f"tt{n}" for n in range(1, 40)),
]
PERSON_IDS = [None, "\\N", "", "tt1", "NM1", *(f"nm{n}" for n in range(1, 70))]
TITLES = [
    *(
        None,
        "",
        " ",
        "  \t",
        "The Red Fox",
        "the red red",
        "THE blue",
        "Red  Fox",
        " a b ",
        "a\u00a0b",
        "a\x1cb",
    ),
    *(
        "a\x0bb",
        "Élan",
        "ÉLAN",
        "Elan",
        "Fox 2",
        "x٣",
        "x²",
        "🌙 moon",
        "two\nlines",
        'say "hi", Fox',
        "back\\slash",
    ),
    " ".join(f"word{n % 700}" for n in range(2000)),
]
NUMBERS = [
    *(
        None,
        "",
        "\\N",
        "NaN",
        "Infinity",
        "-Infinity",
        "0",
        "-0",
        "-1",
        "-0.5",
        "-7",
        "+5",
        ".5",
        "60",
        "60.5",
        "90",
    ),
    *(
        "120",
        "150",
        "300",
        "301",
        "1987",
        "1987.0",
        " 1999 ",
        "\t2030\n",
        "9999",
        "10000",
        "1e3",
        "1.23e+03",
        "5.",
    ),
    *("1,000", "95 min", "198?", "1d", "0x10", "1_000", "1e", "٣", "\u00a05"),
]
LABELS = [
    None,
    "",
    "\\N",
    "maybe",
    "2",
    "True",
    "t",
    " yes ",
    "Y",
    "1",
    "FALSE",
    "f",
    "no\n",
    "N",
    "0",
    "False",
]

_HEADER = (
    "tconst,primaryTitle,originalTitle,startYear,endYear,runtimeMinutes,numVotes,label"
)
TITLE_FILES = [
    (
        "train-1.csv",
        f'{_HEADER}\ntt1,"Fox, ""Red""",,1999,\\N,90,12.0,True\n\ntt1,"two\r\n\r\nlines","",NaN,,,,0\n',
    ),
    (
        "train-2.csv",
        ',LABEL,"Tconst",genre,primarytitle\r\n0,maybe,tt2,x, padded \r\n1,no,,y,a\\\r\n2,no\r\n,,,,,\r\n',
    ),
    ("train-3.csv", _HEADER),
    ("train-4.csv", ""),
    ("train-5 a+b%.csv", '\n\ntconst\n""\ntt3\n \ntt3'),
    (
        "train-6.csv",
        "\ufefftconst,label,primaryTitle\ntt4,t,🌙\ntt5,y,The Fox\ntt6,n,The Owl\n",
    ),
    ("validation_hidden.csv", "tconst,label,numVotes\ntt1,maybe,1e3\n"),
    ("test_hidden-2.csv", '"numVotes","tconst"\n"1,000","tt9"\n'),
    ("train-7.csv.bak", f"{_HEADER}\ntt8,a,b,1,2,3,4,t\n"),
    ("train.csv", f"{_HEADER}\ntt8,a,b,1,2,3,4,t\n"),
    ("notes.txt", "not a shard"),
]

PARTNER_FILES = [
    (
        "train-p1.csv",
        "'Label';'tconst';'primaryTitle';'x, y'\r't';'tt1';'It''s; \"ok\"\n';'a,b'\r'maybe';'';'';''\r",
    ),
    (
        "validation_hidden-p.csv",
        'tconst|numVotes|primaryTitle\r\ntt2|-inf|"a|b"\r\nshort\r\ntt2|+nan|\'Tis\r\n',
    ),
    ("test_hidden-p.csv", "remark\nnothing\n"),
    ("train-p2.csv.bak", "tconst\ntt3\n"),
]

# Maps each file body to its expected layout or error code when parsed as a directing file.
CREW_BODIES = {
    '[{"movie":"tt1","director":"nm1"},{"movie":"tt2","director":"nm2"}]': "records",
    '[{"movie":"tt1","director":"\\\\N"}]': "records",
    ' [{"movie":"tt1"},{"director":"nm2","note":{"movie":[1]}},{}]\n': "records",
    '[{"movie":"tt1","director":null},{"movie":"tt1"}]': "records",
    '[{"movie":7,"director":"it\'s \\"7\\"","movie":"7"}]': "records",
    '[{"movie":"{0: \'a\'}","director":"x"},{"movie":"tt1","director":""}]': "records",
    '{"movie":{"0":"tt1","1":"tt2"},"director":{"1":"nm2","0":"nm1"}}': "column_maps",
    '{"movie":{"0":"tt1","1":"tt2"},"director":{"0":"nm1","2":"nm3"}}': "column_maps",
    '{"movie":5,"movie":{"0":1,"1":"tt9","0":"tt2"},"director":{"0":"nm1","0":null}}': "column_maps",
    '{"movie":{},"director":{}}': "column_maps",
    '{"movie":["tt1",null,"tt\\u00e9"],"director":["nm1","nm2",null],"more":1}': "column_arrays",
    '[{"movie":{"0":"tt1","1":"tt2"},"director":{"1":"nm2","0":"nm1"}}]': "nested",
    "[{\"movie\":\"{0: 'tt1', 1: 'None', -2: 'a, 3: b'}\",\"director\":\"{0: None, 1: 'x', -2: ''}\"}]": "nested",
    '[{"movie":" {\\"0\\": \\"tt1\\"}\\n","director":"{0: \'\\\\\\\\N\', 0: \'a\\\\xa0\\\\\'\'}"}]': "nested",
    "": "bad_json",
    " \n": "bad_json",
    '[{"movie":"tt1","director":"nm1"},{"mov': "bad_json",
    '[{"movie":"tt1","director":"nm1"}] trailing': "bad_json",
    '[{"movie":"tt1","director":"nm1"}],"end":null}': "bad_json",
    '{"movie":[],"director":[]}{"movie":[],"director":[]}': "bad_json",
    "[{'movie':'tt1','director':'nm1'}]": "bad_json",
    '[{"movie":"tt1","director":"nm1\n},{"movie":"tt2","director":"nm2"}]': "bad_json",
    '[{"movie":{},"director":{,}}]': "bad_json",
    '[{"movie":"{broken","director":"{broken"}]': "bad_dictionary",
    '[{"movie":"{a: \'tt1\'}","director":{"a":"nm1"}}]': "bad_dictionary",
    '[{"movie":"{0: \'tt1\'} x","director":{"0":"nm1"}}]': "bad_dictionary",
    '[{"movie":{"0":"tt1"},"director":["nm1"]}]': "bad_dictionary",
    '[{"movie":{"0":"tt1"}}]': "bad_dictionary",
    '[{"movie":{"0":"tt1","1":"tt2","1":"tt3"},"director":"{0: \'nm1\', 7: None}"}]': "key_mismatch",
    '{"movie":["tt1",2],"director":["nm1"]}': "length_mismatch",
    "[]": "unknown_layout",
    "null": "unknown_layout",
    '"[{}]"': "unknown_layout",
    '{"movie":"tt1","director":"nm1"}': "unknown_layout",
    '{"movie":"{\\"0\\":\\"tt1\\"}","director":"{\\"0\\":\\"nm1\\"}"}': "unknown_layout",
    '{"movie":{"0":"tt1"},"director":["nm1"]}': "unknown_layout",
    '[{"film":"tt1","director":"nm1"},{"Movie":"tt2","director":"nm2"}]': "unknown_layout",
    '[{"movie":"tt1","director":"nm1"},null]': "unknown_layout",
    '[{"movie":"tt1","director":"nm1"},["tt2","nm2"]]': "unknown_layout",
    '[{"movie":"tt1","director":"nm1"},{"movie":2,"director":"nm2"}]': "unknown_layout",
    '[{"movie":{"0":"tt1"},"director":{"0":true}}]': "unknown_layout",
}

_random = random.Random(7)


def _random_title_row() -> tuple:
    key = (
        "tt1"
        if _random.random() < 0.3
        else _random.choice([*KEYS, f"tt{_random.randrange(100, 10_000)}"])
    )
    return key, *_random.choices(TITLES, k=2), *_random.choices(NUMBERS, k=4)


def _random_revision_row(revision_id: int) -> tuple:
    revised_at = datetime(2025, 1, 1) + timedelta(hours=12 * _random.randrange(8))
    received_at = revised_at + timedelta(
        hours=_random.choice([0, 24, 24, 300]), microseconds=_random.randrange(2)
    )
    return (
        revision_id,
        None if _random.random() < 0.15 else revised_at,
        received_at,
        *_random_title_row(),
        _random.choice(LABELS),
    )


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + _random.choices(rows, k=len(rows) // 5)


def _random_credit_rows(n_rows: int) -> list[tuple]:
    return _with_duplicates(
        [
            (
                _random.choice([*KEYS, "tt1", "tt1", "unknown"]),
                _random.choice(PERSON_IDS),
            )
            for _ in range(n_rows)
        ]
    )


TABLES = {
    "train_titles": _with_duplicates(
        [
            (*_random_title_row(), _random.choice(LABELS), f"shard-{n % 30}")
            for n in range(150)
        ]
    ),
    "validation_titles": _with_duplicates([_random_title_row() for _ in range(25)]),
    "test_titles": _with_duplicates([_random_title_row() for _ in range(25)]),
    "directing": _random_credit_rows(30),
    "writing": _random_credit_rows(70),
    "title_files": TITLE_FILES,
    "partner_title_files": PARTNER_FILES,
    "directing_files": [
        (f"directing-{n}.json", body) for n, body in enumerate(CREW_BODIES)
    ],
    "writing_files": [
        (f"writing-{n}.json", body.replace("director", "writer"))
        for n, body in enumerate(CREW_BODIES)
    ],
    "title_revisions": _with_duplicates(
        [
            _random_revision_row(revision_id)
            for revision_id in _random.sample(range(1000), 60)
        ]
    ),
}
