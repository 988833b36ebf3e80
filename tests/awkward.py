"""Small synthetic test tables with nulls, duplicates, hot keys and malformed text."""

import itertools
import random
from datetime import datetime, timedelta

from tests.support import write_rows

DAY = 86_400_000
STATES = [
    *["AA"] * 6,
    *["BB", "CC", None] * 2,
    "BB",
    "aa",
    " AA",
    "",
    "--",
    "\xc9",
    "E\u0301",
]
CITIES = [
    "Alto",
    "Alto",
    "alto",
    "Baixo",
    "",
    " ",
    "two\nlines",
    "x" * 3000,
    None,
    None,
]
GRADES = ["6º ano", "6° ano", "7º ano", "7º ANO", "", None]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-06-01",
    "/Date()/",
    "/date(5)/",
    "/Date(١٢)/",
    "/Date(0)/",
    "/Date(0000000000000000000000001748736000123)/",
    "/Date(9223372036854)/",
    "/Date(9223372036855)/ /Date(5)/",
    "/Date(99999999999999999999999)/",
    "/Date(-86400000)/",
    "/Date(-9223372036854)/",
    "/Date(-9223372036855)/",
    "/Date(-9223372036854775808)/",
    "/Date(1748736000000-0300)/",
    "/Date(1748736000000+030)/",
    "was /Date(-1)/, now /Date(1748757600000)/.",
]
SCORES = [
    None,
    float("nan"),
    -0.1,
    1.5,
    0.0,
    -0.0,
    1.0,
    0.5,
    0.5,
    0.25,
    1e-300,
    1 - 1e-16,
]

# Deliberately corrupted export files, by origin and dataset.
EXPORT_FILES = [
    ("primary", "students", ["export timed out"]),
    ("primary", "schools", ["", "   "]),
    ("primary", "schools", ["idescola;IDProfessor ;DataConclusaoCadastro", "1;2;3"]),
    ("primary", "notes", ["IDProfessor;UF;Municipio", "1;AA;Alto"]),
    (
        "primary",
        "teachers",
        [
            " ",
            '\N{BYTE ORDER MARK}"UF";Nota;IDProfessor;Municipio;UF;DataNascimento;Vazio;',
            "AA;1.5;1;Alto;ZZ;/Date(0)/",
            'NA;-2;"2";"a;b ""c""";ZZ;"null";;',
            '"";3;-3;say "hi";;x',
            r"AA;4;;\;;/Date(5)/",
            "AA;5;4;Alto;;;;;",
            "UF;Nota;IDProfessor;Municipio",
        ],
    ),
    (
        "fallback",
        "teachers",
        [
            "IDProfessor;UF;Municipio;DataCadastro",
            "1;AA;Alto;/Date(1748736000000)/",
            "1;AA;Alto;/Date(1748736000000)/",
            "NULL; AA ;#N/A N/A;/Date(1)/",
            "0007;na;\N{GRINNING FACE}",
            "9223372036854775807",
            "9223372036854775808;AA",
            "-9223372036854775808;AA",
            "+5;AA",
            " 5;AA",
            "5.0;AA",
            "\t",
            ";",
            '6;"open;Alto',
            '6;"AA"x;Alto;;;',
            '6;"AA""',
            '6;"""";"' + 'long ""text"";' * 5000 + '"',
            "x;AA;Alto;;",
        ],
    ),
    ("fallback", "teachers", ["Municipio;UF;IDProfessor"]),
    (
        "fallback",
        "schools",
        [
            "IDEscola;IDProfessor;DataConclusaoCadastro;IDAluno;Serie",
            "1;1;x;y;z",
            ";7;",
            "a;1;",
        ],
    ),
    (
        "fallback",
        "students",
        [
            "Serie;IDAluno;IDProfessor;DataConclusaoCadastro",
            "6;1;1;",
            "",
            "99999999999999999999;2",
        ],
    ),
    (
        "elsewhere",
        "schools",
        ["IDEscola;IDProfessor;DataConclusaoCadastro", "5;5;", '"'],
    ),
]


def write_tables(output_dir):
    """Write all six tables and return the output directory."""
    rng = random.Random(7)
    teacher_ids = [-(2**63), 2**63 - 1, 0, *range(10, 1000, 4)]
    skewed_teacher_ids = (
        [teacher_ids[5]] * 50 + teacher_ids[::3] + [None] * 10 + [5000, 5001]
    )

    def random_profile():
        registration_date = f"/Date({20_213 * DAY + rng.randrange(150 * DAY)})/"
        birth_date = f"/Date({rng.randrange(-1500, 12_000) * DAY})/"
        dates = [
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else d
            for d in (registration_date, birth_date)
        ]
        return rng.choice(STATES), rng.choice(CITIES), *dates

    shared_profile = ("AA", "Alto", "/Date(1748757600000)/", "/Date(400000000000)/")
    teachers = [
        (i, *(shared_profile if rng.random() < 0.25 else random_profile()))
        for i in teacher_ids
    ]
    teachers += [
        (2000 + i, "BB", None, date, date) for i, date in enumerate(EDGE_CASE_DATES)
    ]

    def random_id(limit):
        return rng.choice([None, 1, rng.randrange(limit), rng.randrange(limit)])

    schools = [
        (random_id(90), rng.choice(skewed_teacher_ids), rng.choice(EDGE_CASE_DATES))
        for _ in range(150)
    ]
    students = [
        (
            random_id(500),
            rng.choice(skewed_teacher_ids),
            rng.choice(GRADES),
            rng.choice(EDGE_CASE_DATES[:8]),
        )
        for _ in range(600)
    ]

    def random_timestamp():
        return datetime(2025, 10, 5, 23, 30) + timedelta(hours=12 * rng.randrange(20))

    signup_teacher_ids = [3000] * 20 + list(range(3001, 3060)) + teacher_ids[:20]
    signup_feed = [
        (i, rng.choice(signup_teacher_ids), *random_profile(), random_timestamp())
        for i in range(140)
    ]
    signup_feed += [
        (200 + i, *teacher, random_timestamp())
        for i, teacher in enumerate(teachers[30:40])
    ]
    signup_feed += [
        (300 + i, 4000 + i, *shared_profile, random_timestamp()) for i in range(12)
    ]
    signup_feed += [
        (400, 4100, "new", None, None, "/Date(9223372036854)/", random_timestamp())
    ]

    score_log = []
    for teacher_id, model in itertools.product(
        range(160), ["a", "B", "b", "é", "mute"]
    ):
        stage = ["cv", "cv", "validation", "test", "Test"][teacher_id % 5]
        fold = rng.choice([0, 1, 2, None]) if teacher_id % 5 != 3 else None
        label, prediction = (rng.choice([0, 0, 0, 1, 1, 1, None, 2]) for _ in range(2))
        score = (
            rng.choice(SCORES)
            if rng.random() < 0.5
            else rng.random() ** (2 - (label == 1))
        )
        logged_score = None if model == "mute" else score
        score_log.append(
            (
                teacher_id,
                model,
                stage,
                fold,
                rng.choice(STATES),
                label,
                prediction,
                logged_score,
                random_timestamp(),
            )
        )
    score_log += [(row[0], "a2", *row[2:]) for row in score_log if row[1] == "a"]
    score_log += [
        (1, "lone", stage, None, None, 1, 0, 0.5, random_timestamp())
        for stage in ("validation", "cv")
    ]
    score_log += [
        (i, "sharp", "cv", 0, None, i % 2, 0, i % 2 * 1e-9, random_timestamp())
        for i in range(9)
    ]

    export_lines = [
        (origin, dataset, file_id, 3 * line_no, text)
        for file_id, (origin, dataset, lines) in enumerate(EXPORT_FILES)
        for line_no, text in enumerate(lines, start=1)
    ]
    tables = {
        "teachers": teachers,
        "schools": schools + schools[:9],
        "students": students + students[:40],
        "signup_feed": signup_feed + signup_feed[:25],
        "score_log": score_log + score_log[:60],
        "export_lines": [(1000 - i, *line) for i, line in enumerate(export_lines)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_rows(output_dir, **tables)
