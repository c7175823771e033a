"""Small edge-case test tables. All posts, addresses, papers and malformed requests are synthetic."""

import json
import math
from datetime import datetime, timedelta

import numpy as np

START = datetime(2024, 3, 4)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def post(path: str, hours: float, headers: str, body: str) -> tuple:
    return path, path.split("/")[0], at(hours), f"{headers}\n\n{body}"


SAILING = (
    "Sailing boats need sails, ropes and a steady wind.\nThe harbour shelters boats.\n"
)
BAKING = "Baking bread needs flour, water and patience.\nOvens bake loaves.\n"
DATE_HEADERS = [
    "Mon, 4 Mar 2024 10:00:00 GMT",
    "4 mar 24 10:00 pdt",
    "SUNDAY,  31  DEC 1999 23:59:59 -0330 (NST)",
    "1 Jan 50 00:00:00 +0530",
    "1 Jan 49 00:00",
    "29 Feb 2024 12:00:00 MET",
    "29 Feb 2023 12:00:00 GMT",
    "4 Mar 2024 24:00:00 GMT",
    "4 Mar 2024 10:00:60 GMT",
    "4 March 2024 10:00 GMT",
    "4 Mar 024 10:00 GMT",
    "4 Mar 2024 9:00 GMT",
    "4 Mar 2024 10:00 +01",
    "4 Mar 2024 10:00 GMT+1",
    "0 Mar 2024 10:00 UT",
    "4 Mar 2024",
    "yesterday",
    "",
]

POST_FILES = [
    post(
        "boats/1",
        1,
        "Message-ID: <1@a.test>\nSubject: Knots  \nFrom: ann@a.test\nLines: 2\nNewsgroups: boats",
        SAILING,
    ),
    post(
        "bread/1",
        0,
        "Message-ID: <1@a.test>\nSubject: Knots  \nFrom: ann@a.test\nLines: 2\nNewsgroups: boats",
        SAILING,
    ),
    post(
        "boats/2",
        2,
        "message-id:\t<2@a.test>\nReferences: <gone@a.test> <1@a.test>\n <lost@a.test>\nLines: 9",
        SAILING + "Yes!\n",
    ),
    post(
        "boats/3",
        2,
        "Message-ID: <2@a.test>\nReferences: <9@a.test>\nSubject:\nSubject: second\nLines: x",
        "wind, WIND; Wind's",
    ),
    post(
        "boats/004",
        30,
        "MESSAGE-ID: <4@a.test>\nReferences: <1@a.test><2@a.test> <4@a.test>\nNewsgroups: boats, bread,,boats",
        "ropes",
    ),
    post(
        "boats/5",
        200,
        " lead: on\njunk line\nA.B-c: d: e\n:x\nSubject: one  \n\t two\nMessage-ID: <5@a.test>",
        "To: sails harbour mizzen",
    ),
    post(
        "bread/2",
        3,
        "Message-ID: <6@a.test>\nReferences: <7@a.test>\nNewsgroups: bread, bread",
        BAKING,
    ),
    post(
        "bread/3", 4, "Message-ID: <7@a.test>\nReferences: <6@a.test>", BAKING + BAKING
    ),
    post(
        "bread/4",
        32,
        "Message-ID: <8@a.test>\nReferences: <7@a.test>",
        "Crème BRÛLÉE, cafe\u0301 x 3d don't re-bake flour " + "z" * 3000,
    ),
    post("bread/5", 33, "Message-ID: <9@a.test>\nLines: 0", " \t\n\n"),
    post("bread/6", 199, "Message-ID: <A@a.test>", "the and of it"),
    post("bread/7.bak", 150, "Message-ID: <a@a.test>", "Ovens baking loaves of bread"),
    post("bread/_8", 5, "Message-ID: <hidden@a.test>", "flour water"),
    post(
        "bread/1234567890123456789", 5, "Message-ID: <long@a.test>", "unheard novelties"
    ),
    post("bread/9", 100, "Message-ID:  ", "quixotic zephyrs"),
    (
        "boats/6",
        "boats",
        at(6),
        "Message-ID: <crlf@a.test>\r\nSubject: a\r\n b\r\nLines: 1\r\n\r\nsteady boats\r\r\n",
    ),
    ("boats/7", "boats", at(7), ""),
    ("boats/8", "boats", at(8), "Message-ID: <cut@a.test>\nSubject: sails"),
    ("boats/9", "boats", at(9), "\nMessage-ID: <body@a.test>\n\nharbour"),
    post("silent 100%/1", 9, "Message-ID: <silent@a.test>", ""),
    post("Ωmega/1", 9, "Message-ID: <far@a.test>", "λόγος 文柳 журнал"),
    *(
        post(
            f"dates/{n}",
            10 + n,
            f"Message-ID: <d{n}@a.test>\nReferences: <d{n - 1}@a.test>\nDate: {date}\nDate: {DATE_HEADERS[0]}",
            f"clocks {'ticking ' * (n % 3)}{'calendars ' * (n % 4)}",
        )
        for n, date in enumerate(DATE_HEADERS)
    ),
]

PAPERS = [
    (
        "1",
        "alpha",
        "pdf",
        "Sails",
        "The sailors were sailing.  Sails\tand\u00a0ropes \n",
        "en",
        0,
        1,
        at(-99),
    ),
    (
        "2",
        "alpha",
        "paper",
        None,
        "The sailors were sailing.  Sails\tand\u00a0ropes \n",
        "en",
        0,
        3,
        at(-99),
    ),
    (
        "02",
        "alpha",
        "pdf",
        "Velas",
        "Los marineros NAVEGABAN rápidamente, navegando con las velas",
        "es",
        1,
        1,
        None,
    ),
    ("3", "alpha", "pdf", "Ropes", " ropes sailing knots", "en", None, 2, at(-99)),
    ("a", "alpha", "pdf", "", "", "en", 1, 1, at(-99)),
    ("A", "alpha", "pdf", "Blank", " \x0b\f\r\n", None, None, 1, at(-99)),
    ("4", "alpha", "pdf", "None", None, "es", 2, 1, at(-99)),
    ("5", "alpha", "pdf", "Upper", "Los marineros navegaban", "ES", None, 1, at(-99)),
    *(
        (
            f"n{n}",
            "alpha",
            "pdf",
            None,
            f"{'velas ' * (n % 4)}{'puertos ' * (n % 3)} marinero",
            "es",
            n % 3,
            1,
            None,
        )
        for n in range(9)
    ),
    ("1", "beta", "pdf", "Alone", "only one paper here", "en", None, 7, at(-99)),
    ("1", "gamma", "pdf", "Twin", "shared words first", "en", 5, 1, at(-99)),
    ("2", "gamma", "pdf", "Twin", "shared words second", "fr", None, 1, at(-99)),
]


def make_index_request(
    request_id: int,
    project_id: str | None,
    document: dict | str | None,
    sent: float,
    delay: float = 0,
) -> tuple:
    return (
        request_id,
        project_id,
        json.dumps(document) if isinstance(document, dict) else document,
        at(sent),
        at(sent + delay),
    )


INDEX_REQUESTS = [
    *[
        make_index_request(
            1,
            "alpha",
            {
                "id": 1,
                "title": "New sails",
                "body": "fresh sails",
                "lang": "en",
                "cluster": 4,
            },
            10,
        )
    ]
    * 3,
    make_index_request(
        2, "alpha", {"id": "1", "title": "Older, but late", "year": 2001}, 5, delay=400
    ),
    make_index_request(
        3,
        "alpha",
        {"id": "new", "title": 7, "cluster": 2**31, "year": "2001", "a.b": None},
        20,
        delay=1,
    ),
    make_index_request(
        4,
        "alpha",
        {
            "id": "new",
            "Title": "x",
            "body": "ropes ropes",
            "cluster": "3",
            "year": None,
            "a.b": [1],
        },
        20,
        delay=1.01,
    ),
    make_index_request(
        5,
        "delta",
        '\n{ "i\\u0064": -5, "title": "caf\\u00e9 \\"q\\"", "cluster": 1.0, "venue": {"id": 1}, "open": true }',
        167.99,
    ),
    make_index_request(6, "delta", {"id": "-5", "cluster": -(2**31)}, 168),
    make_index_request(7, None, {"id": "1"}, 1),
    *(
        make_index_request(10 + n, "alpha", payload, 1)
        for n, payload in enumerate(
            [
                None,
                "",
                "null",
                "17",
                '"{}"',
                '[{"id": 1}]',
                '{"id": "1", "title": "cut',
                '{"id": 1} tail',
                '{"id": 1}{"id": 2}',
                "{'id': 1}",
            ]
        )
    ),
    *(
        make_index_request(30 + n, "alpha", {"id": value}, 2)
        for n, value in enumerate([None, "", 2.5, 2.0, True, ["1"], {"id": 1}])
    ),
    make_index_request(40, "alpha", {"ID": "1", "meta": {"id": "1"}}, 2),
    *(
        make_index_request(
            50 + n, "beta", {"id": "1", "title": f"Draft {n}"}, 30 + n % 4, delay=n * 20
        )
        for n in range(14)
    ),
]


def update(
    request_id: int,
    project_id: str | None,
    doc_id: str | None,
    fields: dict | str | None,
    sent: float,
) -> tuple:
    patch = json.dumps({"doc": fields}) if isinstance(fields, dict) else fields
    return request_id, project_id, doc_id, patch, at(sent), at(sent)


UPDATE_REQUESTS = [
    update(1, "alpha", "1", {"title": "Wiped out", "lang": "fr"}, 9),
    *[update(2, "alpha", "1", {"cluster": 8}, 10)] * 2,
    update(3, "alpha", "2", {"cluster": None, "title": "Set"}, 3),
    update(
        4, "alpha", "2", {"title": 5, "Cluster": 1, "cluster": 0.5, "body": None}, 4
    ),
    update(6, "alpha", "3", {"lang": "de"}, 4),
    update(5, "alpha", "3", {"lang": "pt", "cluster": 2**40}, 4),
    update(7, "alpha", "3", {}, 5),
    update(8, "alpha", "new", {"title": "Too early"}, 19),
    update(9, "alpha", "new", {"lang": "en"}, 20),
    update(10, "alpha", "nobody", {"cluster": 1}, 1),
    update(11, None, "1", {"cluster": 1}, 1),
    update(12, "alpha", None, {"cluster": 1}, 1),
    *(
        update(20 + n, "gamma", "1", payload, 1)
        for n, payload in enumerate(
            [
                None,
                '{"doc": {"cluster": 1',
                '{"cluster": 1}',
                '{"doc": [{"cluster": 1}]}',
                '{"doc": null}',
                '{"doc": "{}"}',
            ]
        )
    ),
]

DOC_LOOKUPS = [
    (lookup_id, project_id, doc_id, at(hours))
    for lookup_id, (project_id, doc_id, hours) in enumerate(
        [
            ("alpha", "1", -200),
            ("alpha", "1", 5),
            ("alpha", "1", 10),
            ("alpha", " 1", 10),
            ("alpha", "01", 10),
            ("alpha", "A", 0),
            ("alpha", "new", 19),
            ("alpha", "new", 20),
            ("Alpha", "1", 0),
            (None, "1", 0),
            ("alpha", None, 0),
            (None, None, 0),
            ("delta", "-5", 999),
            *(("beta", "1", 29 + n / 2) for n in range(10)),
        ]
    )
]

CLUSTERS = [
    *(
        (doc_id, "alpha", 1, n % 2, at(-50))
        for n, doc_id in enumerate(["1", "2", "3", "4", "5", "a"])
    ),
    *(
        (doc_id, "alpha", 3, n // 2, at(-40))
        for n, doc_id in enumerate(["1", "2", "3", "4", "ghost"])
    ),
    *[("1", "alpha", 4, 0, at(7))] * 2,
    ("2", "alpha", 4, 5, None),
    ("2", "alpha", 4, 1, at(-30)),
    ("3", "alpha", 4, 1, at(-30)),
    (
        "3",
        "alpha",
        4,
        2,
        at(-30),
    ),
    ("a", "alpha", 4, 1, at(-30) + timedelta(microseconds=1)),
    ("new", "alpha", 4, 1, None),
    (
        "ghost",
        "alpha",
        4,
        1,
        None,
    ),
    ("1", "alpha", 5, None, at(0)),
    (None, "alpha", 6, 1, at(0)),
    ("1", None, 7, 1, at(0)),
    ("", "", 1, 0, None),
    *(
        (doc_id, "gamma", run_id, cluster, None)
        for run_id, cluster_pair in enumerate([(0, 0), (3, 3), (0, 1), (1, 0)], 1)
        for doc_id, cluster in zip("12", cluster_pair)
    ),
    ("1", "beta", 1, 0, at(99)),
    ("1", "beta", 2, 0, at(99)),
]

TOKEN_ROWS = [
    (1, 0, "en", ["I", "saw", "THE", "red", "kites", "saw"]),
    (2, None, "en", ["the,", " the", None, "", "Don't", "Running"]),
    (3, 1, "es", ["Los", "niños", "ESTÁN", "jugando", "the"]),
    (4, 1, "EN", ["The", "of"]),
    (5, 2, None, None),
    (6, 2, "de", []),
    (7, 2, "tr", ["BU", "é", "abcde", "IÇIN"]),
]

WORD_LISTS = [
    (1, "en", ["Running", "skies", None, "", "dogs'", " cats", "running"]),
    (2, "es", ["CANTÁBAMOS", "canciones", "running", "cancio\u0301n"]),
    (3, "fr", ["Chantons", None]),
    (4, None, ["Running"]),
    (5, "en", None),
    (6, "es", []),
]

_RNG = np.random.default_rng(5)
_CLUSTER_CENTERS = _RNG.normal(0, 3, (3, 32))
_LABELED_VECTORS = [
    (n % 3, (_CLUSTER_CENTERS[n % 3] + _RNG.normal(0, 0.5, 32)).tolist())
    for n in range(60)
]
_FIRST_VECTOR = _LABELED_VECTORS[0][1]
_VECTORS = [
    (0, None),
    (None, []),
    (1, [1.0, None]),
    (1, [math.nan, None]),
    (1, [math.nan] * 32),
    (2, [-math.inf, *_FIRST_VECTOR[1:]]),
    (None, [-4.0]),
    (0, [1.0, 2.0, 3.0]),
    (0, [*_FIRST_VECTOR, 1.0]),
    *[(0, _FIRST_VECTOR)] * 9,
    (None, [2 * x for x in _FIRST_VECTOR]),
    (None, [0.0, -0.0] * 16),
    (None, [2.5] * 32),
    (None, [math.cos(math.pi * (n + 0.5) * 20 / 32) for n in range(32)]),
    (None, [900.0 * x + 1 for x in _FIRST_VECTOR]),
    (-7, [-x for x in _FIRST_VECTOR]),
    *_LABELED_VECTORS,
]
FEATURE_VECTORS = [
    (n, label, features, at(n // 15 * 47.5))
    for n, (label, features) in enumerate(_VECTORS)
]

PROBE_VECTORS = list(
    enumerate(
        [
            _FIRST_VECTOR,
            _FIRST_VECTOR,
            _CLUSTER_CENTERS[1].tolist(),
            [0.0] * 32,
            [1.0],
            [math.nan] * 32,
            None,
        ]
    )
)

SEARCH_QUERIES = list(
    enumerate(
        ["WIND and boats, wind", "bread unknownword", "the of", "unknownword", "", None]
    )
)

DOCUMENTS = [
    (n, text, lang, "made-up", None)
    for n, (text, lang) in enumerate(
        [
            ("The wind fills the sails, the  wind\tdrops", "en"),
            ("The wind fills the sails, the  wind\tdrops", "en"),
            ("wind and rain_2 x", "en"),
            ("El viento y la lluvia del año", "es"),
            ("El viento del mar", "es"),
            (
                "Le vent et la\u00a0pluie",
                "fr",
            ),
            ("Der Wind und der Regen", "de"),
            ("The wind", None),
            ("the of", "en"),
            ("", "en"),
            (None, None),
        ]
    )
]

TABLES = {
    "post_files": POST_FILES,
    "papers": PAPERS,
    "index_requests": INDEX_REQUESTS,
    "update_requests": UPDATE_REQUESTS,
    "doc_lookups": DOC_LOOKUPS,
    "clusters": CLUSTERS,
    "token_rows": TOKEN_ROWS,
    "word_lists": WORD_LISTS,
    "feature_vectors": FEATURE_VECTORS,
    "probe_vectors": PROBE_VECTORS,
    "search_queries": SEARCH_QUERIES,
    "documents": DOCUMENTS,
}
