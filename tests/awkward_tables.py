"""Generate a small test warehouse with a high proportion of edge-case values.

All data, including the malformed CSV text, is synthetic.
"""

import math
import random
from pathlib import Path

from holdfast.schema import SUBSCRIBER_SPEC
from tests.support import (
    CSV_HEADER,
    make_csv_line,
    make_timestamp,
    make_leaf,
    write_warehouse,
)

# Includes NFC and NFD forms of one letter, and two characters that sort differently in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "yes",
    "Yes ",
    "NaN",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Y}",
    "\N{GRINNING FACE}",
]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -12.005,
    1.005,
    50.0,
]
EDGE_CASE_NUMERIC_STRINGS = [
    *["", " ", " 7 ", "\t7", "+7", "-0", "12.", ".5", "1.25E3", "1e999", "2147483648"],
    *["NaN", "Infinity", "1d", "0x1p3", "$88.10", "\N{ARABIC-INDIC DIGIT THREE}"],
]
EDGE_CASE_PROBABILITIES = [
    0.0,
    1.0,
    0.5,
    0.49995,
    0.50004,
    0.74995,
    0.75,
    0.07,
    0.29,
    0.57,
    1e-300,
]


def write_edge_case_warehouse(warehouse_dir: Path) -> str:
    rng = random.Random(7)
    all_null_row = {}
    metadata_only_row = {"batch_id": 0, "exported_at": make_timestamp()}
    return write_warehouse(
        warehouse_dir,
        subscribers=_with_duplicates(
            [_random_subscriber(rng) for _ in range(299)] + [all_null_row]
        ),
        subscriber_feed=_with_duplicates(
            [_random_feed_row(rng) for _ in range(299)] + [metadata_only_row]
        ),
        score_log=_with_duplicates(
            [_random_scored_row(rng) for _ in range(599)] + [all_null_row]
        ),
        holdout_scores=_random_holdout_scores(rng),
        model_nodes=_random_forest_nodes(rng),
        landing_files=_random_landing_files(rng),
    )


def _with_duplicates(rows: list[dict]) -> list[dict]:
    """Append enough duplicates of the first row to make up a third of the result."""
    return rows + rows[:1] * (len(rows) // 2)


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.2 else default


def _random_customer_id(rng: random.Random) -> str | None:
    customer_id = "reseller" if rng.random() < 0.3 else f"c{rng.randrange(150)}"
    return _maybe_edge_case(rng, customer_id, EDGE_CASE_STRINGS + ["No"])


def _record(rng: random.Random, categories: list[str]) -> dict:
    categorical_values = {
        name: _maybe_edge_case(rng, rng.choice(categories), EDGE_CASE_STRINGS)
        for name in SUBSCRIBER_SPEC.categoricals
    }
    return categorical_values | {
        "customer_id": _random_customer_id(rng),
        "senior_citizen": _maybe_edge_case(rng, rng.randrange(2), [None, -1]),
        "tenure": _maybe_edge_case(rng, rng.randrange(72), [None, -1]),
        "monthly_charges": _maybe_edge_case(
            rng, round(rng.uniform(20, 120), 2), EDGE_CASE_DOUBLES
        ),
        "total_charges": _maybe_edge_case(
            rng, round(rng.uniform(0, 120), 2), EDGE_CASE_DOUBLES
        ),
    }


def _random_subscriber(rng: random.Random) -> dict:
    return _record(rng, ["Yes", "No"]) | {
        "total_charges": _maybe_edge_case(
            rng, f"{rng.uniform(0, 120):.2f}", EDGE_CASE_NUMERIC_STRINGS + [None, "7\n"]
        ),
        "churn": _maybe_edge_case(
            rng, rng.choice(["Yes", "No", "No"]), EDGE_CASE_STRINGS
        ),
    }


def _random_feed_row(rng: random.Random) -> dict:
    exported_at = make_timestamp(
        days=rng.randrange(5, 9), microseconds=rng.choice([-1, 0, 1, 10**10])
    )
    metadata = {"batch_id": rng.randrange(9), "exported_at": exported_at}
    return _record(rng, ["Yes", "No", "Unseen"]) | metadata


def _random_scored_row(rng: random.Random) -> dict:
    processed_at = make_timestamp(
        days=rng.choice([-30_000, 0, 1, 6, 7, 20]),
        seconds=rng.randrange(-3, 4) * 20,
        microseconds=rng.randrange(2),
    )
    tier = rng.choice(["HIGH RISK", "HIGH RISK", "MEDIUM RISK", "LOW RISK"])
    return {
        "customer_id": _random_customer_id(rng),
        "tenure": _maybe_edge_case(rng, rng.randrange(3), [None]),
        "contract": _maybe_edge_case(rng, "Monthly", EDGE_CASE_STRINGS),
        "monthly_charges": rng.choice(EDGE_CASE_DOUBLES),
        "internet_service": _maybe_edge_case(rng, "Fibre", [None, ""]),
        "churn_probability": _maybe_edge_case(rng, rng.randrange(9) / 8, [None]),
        "churn_prediction": _maybe_edge_case(rng, "WILL CHURN", [None, "WILL RETAIN"]),
        "risk_tier": _maybe_edge_case(rng, tier, [None, "", "high risk"]),
        "processed_at": _maybe_edge_case(rng, processed_at, [None, make_timestamp()]),
    }


def _random_holdout_scores(rng: random.Random) -> list[dict]:
    def make_score_row(example_id: int, model_name: str, churned: float) -> dict:
        probability = rng.choice([rng.random(), rng.choice(EDGE_CASE_PROBABILITIES)])
        raw_score = rng.choice([0.0, -0.0, 3.0, rng.gauss(churned, 2)])
        return {
            "example_id": example_id,
            "model_name": model_name,
            "churned": churned,
            "raw_prediction": [-raw_score, raw_score],
            "probability": [1 - probability, probability],
        }

    rows = [
        make_score_row(example_id, model_name, float(example_id % 3 == 0))
        for example_id in range(120)
        for model_name in ("a", "A", "a.b `c`", *EDGE_CASE_STRINGS[-2:])
        if rng.random() < 0.9
    ]
    rows += [make_score_row(example_id, "only stayers", 0.0) for example_id in range(4)]
    return rows + [make_score_row(-1, "only a churner", 1.0)]


def _random_forest_nodes(rng: random.Random) -> list[dict]:
    nodes = []

    def build_subtree(tree_id: int, depth: int, max_depth: int) -> int:
        node = make_leaf(2**60 - len(nodes), tree_id, depth, rng.random() ** 0.4)
        nodes.append(node)
        if depth < max_depth and (depth < 2 or rng.random() < 0.6):
            feature = rng.choice(
                SUBSCRIBER_SPEC.features + SUBSCRIBER_SPEC.numerics * 2
            )
            if feature in SUBSCRIBER_SPEC.numerics:
                node["threshold"] = rng.choice([0.0, 1.0, 50.0, -12.005])
            else:
                node["category"] = _maybe_edge_case(
                    rng, rng.choice(["Yes", "No"]), EDGE_CASE_STRINGS[1:]
                )
            node["feature"], node["gain"] = feature, rng.uniform(0.01, 0.2)
            node["left_id"] = build_subtree(tree_id, depth + 1, max_depth)
            node["right_id"] = build_subtree(tree_id, depth + 1, max_depth)
        return node["node_id"]

    for max_depth in range(13):
        build_subtree(tree_id=100 - 17 * max_depth, depth=0, max_depth=max_depth)
    rng.shuffle(nodes)
    return nodes


def _random_landing_files(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        return make_csv_line(
            customer_id=rng.choice(["c1", "", '""', " c2 ", '"c,3"', "#4"]),
            contract=rng.choice(["Yes", "No", " ", "back\\slash"]),
            tenure=_maybe_edge_case(
                rng, rng.randrange(72), EDGE_CASE_NUMERIC_STRINGS + ['"12"']
            ),
            total_charges=_maybe_edge_case(
                rng, 60.5, EDGE_CASE_NUMERIC_STRINGS + ['"1,204.50"']
            ),
        )

    contents_by_path = {
        f"batch_{batch_id}/records.csv": "\n".join(
            [CSV_HEADER, *(make_line() for _ in range(batch_id))]
        )
        + "\n"
        for batch_id in range(20)
    }
    contents_by_path |= {
        "batch_0/_SUCCESS": "",
        "batch_1/.records.csv.tmp": f"{CSV_HEADER}\n{make_line()}\n",
        "batch_2/_temporary/0/part.csv": f"{CSV_HEADER}\n{make_csv_line()}\n",
        "tabs.csv": f"{CSV_HEADER}\n\t\n{make_csv_line()}\n \t \n",
        "empty.csv": "",
        "blank.csv": "\n  \r\n\n",
        "deep/er/crlf.txt": f"\r\n \r\n{CSV_HEADER}\r\n{make_line()}\r\n\r\n  \r\n{make_line()}",
        "headerless.csv": f"{make_line()}\n{make_line()}\n",
        "header twice.csv": f"{CSV_HEADER}\n{make_line()}\n{CSV_HEADER}\n{make_line()}\n",
        "padded_header.csv": f"{CSV_HEADER} \n{make_csv_line()}\n",
        "ragged.csv": f"{CSV_HEADER}\nc9\n,\n{make_csv_line()},\n{make_csv_line()}{',x' * 30_000}\n",
    }
    return [
        {"file_path": path, "modified_at": make_timestamp(), "file_text": text}
        for path, text in contents_by_path.items()
    ]
