"""Synthetic test tables that are small, skewed and full of edge cases."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowlens.schema import FEATURE_TYPES
from tests.builders import INF, NAN

CLASSES = ["BENIGN", "DDoS", "DoS", "Never seen", "Web – 'x', \"y\""]
HEADERS = {
    "flow_duration": "Flow Duration",
    "flow_bytes_s": "Flow Bytes/s",
    "idle_max": "Idle, max",
}

_LABELS = ["BENIGN"] * 6 + [
    " BENIGN\t",
    "\xa0DoS",
    "DoS",
    "dos",
    "DDoS",
    CLASSES[4],
    " ",
    "a\\b${c}",
    None,
]
_REQUESTS = [
    None,
    None,
    "",
    " padded ",
    'GET /?a=1,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "é",
    "NaN",
    '""',
]
_START = datetime(2025, 3, 8, 22)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        "flows": _make_flows(rng),
        "live_flows": _make_live_flows(rng),
        "predictions": _make_predictions(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "fold_scores": _make_fold_scores(rng),
        "training_runs": _make_training_runs(),
        "upload_csv": _make_upload_lines(),
        **make_deployed_model_tables(),
    }
    for name, rows in tables.items():
        write_rows(data_dir, name, rng.sample(rows, len(rows)))


def write_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{table_name}.parquet")


def make_deployed_model_tables() -> dict[str, list[dict]]:
    """Build model tables for two trees of different depths and a single-leaf tree. One path yields a tie."""
    nodes = [
        (0, 1, "flow_duration", 3.0, True, [1, 0, 0, 0, 0]),
        (0, 2, None, 0.0, False, [1, 0, 0, 0, 0]),
        (0, 3, "flow_bytes_s", 0.0, False, [1, 0, 0, 0, 0]),
        (0, 6, None, 0.0, False, [0, 0.5, 0.5, 0, 0]),
        (0, 7, None, 0.0, False, [0, 0, 0.25, 0, 0.75]),
        (4, 1, "idle_max", 2.5, True, [1, 0, 0, 0, 0]),
        (4, 2, None, 0.0, False, [0.75, 0.25, 0, 0, 0]),
        (4, 3, None, 0.0, False, [0, 0.5, 0.5, 0, 0]),
        (9, 1, None, 0.0, False, [0.5, 0.25, 0.25, 0, 0]),
    ]
    node_columns = (
        "tree_no",
        "node_no",
        "feature",
        "threshold",
        "missing_left",
        "class_shares",
    )
    return {
        "model_classes": [
            {"class_code": code, "label": label} for code, label in enumerate(CLASSES)
        ],
        "model_features": [
            {"feature_no": feature_no, "feature": name, "csv_header": HEADERS[name]}
            for feature_no, name in enumerate(HEADERS, 1)
        ],
        "forest_nodes": [dict(zip(node_columns, node, strict=True)) for node in nodes],
    }


def _make_measurements(rng: random.Random, n_rows: int) -> list[dict]:
    """Generate feature rows. A third are duplicates, differing only in the sign of zero or kind of missing value."""

    def random_value(feature_index: int, storage_type: str) -> float | None:
        if storage_type == "bigint":
            return rng.choice(
                [
                    None,
                    0,
                    -1,
                    3,
                    *(rng.randrange(2 ** (feature_index + 3)) for _ in range(6)),
                ]
            )
        edge_value = rng.choice([None, NAN, INF, -INF, 0.0, -0.0, 2.5])
        return (
            edge_value
            if rng.random() < 0.3
            else rng.lognormvariate(feature_index / 4, 1)
        )

    rows = [
        {
            name: random_value(i, dtype)
            for i, (name, dtype) in enumerate(FEATURE_TYPES.items())
        }
        for _ in range(n_rows)
    ]
    for i in range(0, n_rows, 3):
        rows[i] = rows[0] | {
            "idle_min": rng.choice([None, NAN, INF]),
            "active_mean": rng.choice([0.0, -0.0]),
        }
    return [
        row | {"bwd_urg_flags": 0, "subflow_fwd_bytes": row["act_data_pkt_fwd"]}
        for row in rows
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return _START + timedelta(
        hours=rng.randrange(30), microseconds=rng.choice([0, 123_456])
    )


def _random_ip_addresses(rng: random.Random) -> dict:
    hosts = [None, "192.0.2.1", "192.0.2.1", "192.0.2.2"]
    return {"source_ip": rng.choice(hosts), "destination_ip": rng.choice(hosts)}


def _make_flows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "record_id": record_id,
            "flow_id": "f",
            **_random_ip_addresses(rng),
            "captured_at": rng.choice([None, _random_timestamp(rng)]),
            "similar_http": rng.choice(_REQUESTS),
            "protocol": rng.choice(["TCP"] * 8 + ["UDP", None]),
            **measurements,
            "attack_type": rng.choice(_LABELS),
        }
        for record_id, measurements in enumerate(_make_measurements(rng, 240), -20)
    ]
    return rows + [rows[5] | {"record_id": 2**62 + offset} for offset in range(3)]


def _make_live_flows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "event_id": event_id,
            "sensor": rng.choice([None, "s1"]),
            "received_at": _random_timestamp(rng),
            "captured_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            **_random_ip_addresses(rng),
            **dict(sorted(measurements.items())),
        }
        for event_id, measurements in enumerate(_make_measurements(rng, 80))
    ]
    rows[1] |= {"idle_max": 1e39, "captured_at": _START - timedelta(days=9)}
    return rows + [rows[2]] * 40 + rows[:10]


def _make_predictions(rng: random.Random) -> list[dict]:
    def make_row(
        prediction_id: int,
        batch_id: int,
        record_id: int,
        model_name: str,
        confidence: float | None,
    ) -> dict:
        return {
            "prediction_id": prediction_id,
            "batch_id": batch_id,
            "record_id": record_id,
            "model_name": model_name,
            "scored_at": _random_timestamp(rng),
            "prediction_label": rng.choice(
                [*CLASSES, "BENIGN", "BENIGN", "benign", " BENIGN", ""]
            ),
            "confidence": confidence,
        }

    rows = [
        make_row(
            prediction_id,
            rng.choice([1, 1, 2, 3]),
            rng.choice([7, rng.randrange(-20, 230), rng.randrange(-20, 230)]),
            rng.choice(["forest", "boosted/2"]),
            rng.choice([None, NAN, -INF, 0.6, 1.0, rng.random(), rng.random()]),
        )
        for prediction_id in range(300)
    ]
    singleton_rows = [
        make_row(900, 4, 9999, "strays only", None),
        make_row(901, 5, 8, "once", 0.25),
    ]
    return rows + singleton_rows + [rows[0]] * 100 + rows[:20]


def _make_holdout_scores(rng: random.Random) -> list[dict]:
    def random_probabilities(with_ties: bool) -> list | None:
        if rng.random() < 0.15:
            return rng.choice(
                [
                    None,
                    [],
                    [1.0],
                    *(
                        [invalid, 0.0, 0.0, 0.0, 1.0]
                        for invalid in (None, NAN, INF, -INF)
                    ),
                ]
            )
        weights = [
            rng.choice([1, 2]) if with_ties else rng.random() ** 4 for _ in CLASSES
        ]
        return [weight / sum(weights) for weight in weights]

    true_labels_by_model = {
        "forest": ["BENIGN", "DoS", "DDoS", "benign", None],
        "boosted": ["BENIGN", "BENIGN", "DoS", CLASSES[4]],
        "no attacks": ["BENIGN"],
        "only attacks": ["DoS"],
        "no truth": [None],
    }
    return [
        {
            "sample_id": sample_id,
            "model_name": model_name,
            "true_label": rng.choice(labels),
            "probabilities": random_probabilities(model_name == "forest"),
        }
        for model_name, labels in true_labels_by_model.items()
        for sample_id in range(60)
    ]


def _make_fold_scores(rng: random.Random) -> list[dict]:
    def random_score() -> float | None:
        return (
            rng.choice([None, NAN, INF])
            if rng.random() < 0.1
            else rng.choice([0.9, rng.random()])
        )

    return [
        {
            "run_id": run,
            "train_size": size,
            "fold_no": fold,
            "train_score": random_score(),
            "val_score": random_score(),
        }
        for run in range(1, 6)
        for size in (10, 20, 30)
        for fold in range(run)
    ]


def _make_training_runs() -> list[dict]:
    valid = {
        "best_model_name": "forest",
        "validation_metrics": {"accuracy": 1, "f1_weighted": 0.5},
        "trained_at": "t",
    }
    variants = [
        {},
        {"best_model_name": 7, "trained_at": ""},
        {"best_model_name": "", "trained_at": 2025},
        {"validation_metrics": {"accuracy": "0.9", "f1_weighted": True}},
        {"validation_metrics": [0.9]},
    ]
    # The documents appended after the variants are intentionally invalid.
    documents = [json.dumps(valid | variant, indent=1) for variant in variants]
    documents += [
        None,
        "",
        "{}",
        "[]",
        "3",
        "null",
        json.dumps(valid)[:40],
        "{} trailing",
        "{'best_model_name': 'x'}",
    ]
    return [
        {"run_id": run_id, "metadata_json": text}
        for run_id, text in enumerate(documents)
    ]


def _make_upload_lines() -> list[dict]:
    header = 'Flow Duration,Flow Bytes/s,"Idle, max"'
    reordered_header = '"Idle, max",Flow Bytes/s,Flow Duration'
    files = {
        "plain.csv": [header, *(f"{i},{i - 5}e0,+{i}." for i in range(12))],
        "é windows.csv": [
            f"\ufeffNote,{reordered_header}\r",
            '"a,""b""",3,"-1",9\r',
            "\r",
            "x,.5\r",
        ],
        "dirty.csv": [
            header,
            "NA,inf,-Infinity",
            "",
            ",,",
            "9223372036854775808,+inf,1e999",
            "None,nan,N/A",
        ],
        "twice.csv": [f"{header},Flow Duration", "9,1,1,word"],
        "words.csv": [header, "1,2,3", "1d,0x10, 3"],
        "header only.csv": [header],
        "blank header.csv": ["", "1"],
        "padded.csv": [" Flow Duration,flow bytes/s", "-9223372036854775808,2"],
        "long line.csv": [header, "1,2,3", "1,2,3,4"],
        "open quote.csv": [header, '1,"2,3'],
    }
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        {"line_id": -i, "file_name": name, "line_no": line_no, "line_text": text}
        for i, (name, line_no, text) in enumerate(numbered_lines)
    ]
