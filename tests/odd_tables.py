"""Small edge-case input tables. All patients, stays, scores and malformed lines are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from stayrisk.schema import DIAGNOSES, DRUGS, STAY_COLUMNS
from tests.helpers import write_tables

START_TIME = datetime(2021, 3, 1, tzinfo=UTC)
CSV_HEADER = ",".join(STAY_COLUMNS)

_UNIDENTIFIED_ID = 999_999_999

_DIAGNOSIS_CODES = [
    *(
        "428",
        "390",
        "459.9",
        "460",
        "785",
        "785.0",
        "785.5",
        "0786",
        "788",
        "250.83",
        "V250",
        "1250",
        "V57",
        "E888",
    ),
    *(
        "140",
        "240",
        "999.9",
        "1000",
        " 428 ",
        "428\n",
        "428.",
        "4280",
        "428,0",
        "4e2",
        "-428",
        "４２８",
        "9" * 30,
    ),
    *("?", "Missing", "", "pending"),
]

_COLUMN_CHOICES = {
    "race": [
        "Caucasian",
        "Caucasian",
        "AfricanAmerican",
        "?",
        "Missing",
        "caucasian",
        "",
        "Ａ",
        "\U0001f3e5",
    ],
    "gender": ["Female", "Male", " Male", "Unknown/Invalid"],
    "age": ["[0-10)", "[20-30)", "[30-40)", "[50-60)", "[60-70)", "?"],
    "weight": ["?", "?", "[75-100)"],
    "admission_type_id": [1, 2, 10, -1],
    "discharge_disposition_id": [1, 1, 1, 1, 3, 3, 6, 12, 22, 11, 13, 21],
    "admission_source_id": [1, 2, 3, 7, 17],
    "time_in_hospital": [1, 1, 1, 2, 2, 3, 4, 10, 14],
    "payer_code": ["MC", "?"],
    "medical_specialty": [
        "?",
        "Surgery?",
        "who?",
        "Cardiology-Surgery",
        'Unit "B", east',
        "内科",
        "note " * 900,
    ],
    "num_lab_procedures": list(range(1, 90)),
    "num_procedures": [3],
    "num_medications": [-4, -1, 0, 1, 2, 2, 3, 3, 4, 5, 8, 13, 40],
    "number_outpatient": [0] * 12 + [1, 2],
    "number_emergency": [0],
    "number_inpatient": [0] * 6 + [1, 1, 2, 3],
    "number_diagnoses": [9] * 8 + [8, 8, 7, 5, 1],
    **dict.fromkeys(DIAGNOSES, _DIAGNOSIS_CODES),
    "max_glu_serum": ["None", ">200", ">300", "> 300"],
    "a1c_result": ["None", "Norm", ">7", ">8", "≥8"],
    **dict.fromkeys(DRUGS, ["No"] * 30 + ["Up"]),
    "examide": ["No"],
    "miglitol": [None],
    "med_change": ["Ch", "No"],
    "diabetes_med": ["Yes", "No"],
    "readmitted": ["<30", "<30", ">30", "NO", "NO", "NO", " <30", "?"],
}


def make_stay(
    rng: random.Random, encounter_id: int, patient_nbr: int, **overrides
) -> dict:
    """Build a stay record with random edge-case values and occasional nulls."""
    values = {
        name: None if rng.random() < 0.04 else rng.choice(choices)
        for name, choices in _COLUMN_CHOICES.items()
    }
    return {
        "encounter_id": encounter_id,
        "patient_nbr": patient_nbr,
        **values,
        **overrides,
    }


def csv_line(values: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a stay record as a single line of a CSV export."""
    fields = [
        None if values.get(name) is None else str(values[name]).replace("\n", " ")
        for name in STAY_COLUMNS
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_encounters(rng: random.Random) -> list[dict]:
    stays = [
        make_stay(rng, 10 * n, _UNIDENTIFIED_ID if n % 3 == 0 else rng.randrange(900))
        for n in range(700)
    ]
    outlier_values = {
        "discharge_disposition_id": 1,
        "number_outpatient": 90,
        "number_emergency": 70,
        "number_inpatient": 50,
    }
    stays += [
        make_stay(rng, -5, -1, **outlier_values),
        make_stay(rng, 2**53 + 1, 2**53 + 3, **outlier_values),
    ]
    stays += rng.sample(stays, 30) + [stays[1]] * 100
    rng.shuffle(stays)
    return stays


def _make_feed_messages(rng: random.Random) -> list[dict]:
    messages = [
        {
            "message_id": n,
            "sent_at": START_TIME
            + timedelta(hours=12 * rng.randrange(5), microseconds=-rng.randrange(2)),
        }
        | make_stay(
            rng,
            5 * rng.randrange(120),
            _UNIDENTIFIED_ID if n % 3 == 0 else rng.randrange(1000),
        )
        for n in range(250)
    ]
    messages += rng.sample(messages, 20)
    rng.shuffle(messages)
    return messages


def _make_raw_lines(rng: random.Random) -> list[dict]:
    def make_line(**overrides) -> str:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        return csv_line(
            make_stay(rng, rng.randrange(60), rng.randrange(40)) | overrides, quoting
        )

    integer_cases = [
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "7.0",
        "1e3",
        "٧",
        "+",
        "?",
        str(2**31 - 1),
        str(2**31),
        str(-(2**31)),
    ]
    lines = [make_line() for _ in range(80)] + [
        make_line(num_medications=value) for value in integer_cases
    ]
    lines += [make_line(encounter_id=value) for value in (None, "x", 2**63 - 1, 2**63)]
    lines += [
        make_line(patient_nbr=None, num_medications="x"),
        make_line() + ",extra",
        make_line()[:60],
        make_line() + '"',
        '"' + make_line(),
    ]
    lines += [
        CSV_HEADER,
        CSV_HEADER,
        "",
        None,
        " ",
        "," * 49,
        '"encounter_id",' + CSV_HEADER.partition(",")[2],
        lines[0],
    ]
    rng.shuffle(lines)
    return [
        {
            "line_id": n,
            "file_name": f"site {n % 3}.csv",
            "line_no": n // 3 + 1,
            "raw_line": line,
        }
        for n, line in enumerate(lines)
    ]


def _scores(rng: random.Random) -> list[dict]:
    samplers = {
        "smooth": lambda is_positive: (rng.random() + 0.3 * is_positive) / 1.3,
        "tied": lambda _: rng.choice([0.0, -0.0, 0.1, 0.1, 0.1, 0.5, 1.0]),
        "constant": lambda _: 0.25,
        "crowded": lambda is_positive: 0.4 + (rng.random() + is_positive) * 1e-9,
    }
    rows = []
    for n in range(300):
        outcome = rng.choice(["<30", "NO", ">30", None])
        for model, sampler in samplers.items():
            prob = (
                rng.choice([None, math.nan, -1.0, 1.5])
                if rng.random() < 0.05
                else sampler(outcome == "<30")
            )
            rows.append((5 * n, model, "test" if n % 3 else "train", prob, outcome))
    rows += [(n, "no positives", "train", n / 10, "NO") for n in range(4)]
    rows += [(1, "single", "Test", 0.9, "<30"), (1, "all failed", "test", None, "<30")]
    columns = ("encounter_id", "model_name", "split_name", "prob", "readmitted")
    return [
        dict(
            zip(columns, row),
            scored_at=START_TIME + timedelta(hours=rng.randrange(-1, 50)),
        )
        for row in rows
    ]


def _make_model_terms() -> list[dict]:
    terms = [
        ("wide", "intercept", None, -0.5),
        ("wide", "intercept", "ignored level", 0.1),
        ("wide", "number_inpatient", None, 0.3),
        ("wide", "number_inpatient", None, 0.05),
        ("wide", "number_inpatient", "2", -0.7),
        ("wide", "admission_type_id", None, 9.0),
        ("wide", "admission_type_id", "10", 0.4),
        ("wide", "race", "?", 0.2),
        ("wide", "race", "", 0.6),
        ("wide", "race", "", 0.1),
        ("wide", "Race", "Caucasian", 9.0),
        ("wide", "shoe size", "9", 9.0),
        ("wide", "diag_1_group", "Digestive", 0.8),
        *(
            ("wide", "diag_2", code, index / 100)
            for index, code in enumerate(_DIAGNOSIS_CODES)
        ),
        ("narrow", "patient_nbr", str(_UNIDENTIFIED_ID), 800.0),
        ("narrow", "gender", " Male", -900.0),
    ]
    columns = ("model_name", "feature", "level_text", "coefficient")
    return [dict(zip(columns, term), term_id=n) for n, term in enumerate(terms)]


def _make_tree_nodes(rng: random.Random) -> list[dict]:
    features = [
        "number_inpatient",
        "num_medications",
        "discharge_disposition_id",
        "time_in_hospital",
        "race",
        None,
    ]
    trees = [
        *(
            ("forest", "forest", tree_no, [1, *rng.sample(range(2, 16), 11)])
            for tree_no in (-2, 0, 1, 7)
        ),
        ("forest", "forest", 9, [0, 2, 3]),
        *(
            ("mixed", kind, tree_no, range(1, 8))
            for tree_no, kind in enumerate(("forest", "boosted"))
        ),
        ("rootless", "boosted", 1, [2, 3]),
    ]
    nodes = [
        (
            model,
            kind,
            tree_no,
            node_no,
            rng.choice(features),
            rng.choice([0.5, 1.0, 2.0, 3.0, None]),
        )
        for model, kind, tree_no, node_numbers in trees
        for node_no in node_numbers
    ]
    nodes += [
        ("deep", "boosted", 0, 2**depth, "number_inpatient", 1.0) for depth in range(40)
    ]
    columns = ("model_name", "model_kind", "tree_no", "node_no", "feature", "threshold")
    return [
        dict(
            zip(columns, node),
            node_id=n,
            leaf_value=None if n % 5 == 0 else rng.random(),
        )
        for n, node in enumerate(nodes)
    ]


def write_edge_case_tables(folder: Path) -> str:
    """Write all six input tables."""
    rng = random.Random(7)
    return write_tables(
        folder,
        encounters=_make_encounters(rng),
        encounter_feed=_make_feed_messages(rng),
        encounter_lines=_make_raw_lines(rng),
        risk_scores=_scores(rng),
        linear_terms=_make_model_terms(),
        tree_nodes=_make_tree_nodes(rng),
    )
