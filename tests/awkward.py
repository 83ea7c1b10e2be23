"""A copy of the sample tables with odd rows worked in. All added rows are made up for the tests."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldsmith.layout import RAW_FEATURES

Rows = list[dict]

NOT_FINITE = (None, math.nan, math.inf, -math.inf)
_MOMENT = datetime(2024, 2, 1, tzinfo=UTC)


def write_edge_case_tables(source: Path, target: Path, empty_features: bool) -> None:
    """Apply each input table's edge-case transform and write the result to `target`.

    With `empty_features`, one feature has no valid values in train, one in test, and one in both.
    """
    null_features = ["var_3", "var_4", "var_5"] if empty_features else []
    transforms = {
        "train_rows": lambda rows: _add_feature_edge_cases(
            rows, "train", null_features[:2]
        ),
        "test_rows": lambda rows: _add_feature_edge_cases(
            rows, "test", null_features[1:]
        ),
        "oof_scores": _add_oof_score_edge_cases,
        "test_scores": _add_test_score_edge_cases,
        "score_template": _add_score_template_edge_cases,
        "saved_runs": _add_saved_run_edge_cases,
        "card_payments": _add_card_payment_edge_cases,
        "tuning_trials": _add_tuning_trial_edge_cases,
        "csv_lines": _add_csv_line_edge_cases,
        "documents": _add_document_edge_cases,
        "tree_nodes": lambda rows: rows[::-1],
    }
    for name, transform in transforms.items():
        table = pq.read_table(source / f"{name}.parquet")
        transformed = pa.Table.from_pylist(transform(table.to_pylist()), table.schema)
        pq.write_table(transformed, target / f"{name}.parquet")


def _add_feature_edge_cases(rows: Rows, prefix: str, null_features: list[str]) -> Rows:
    """Add a hot key, null features, signed zeros, and rows filled with null, NaN or infinity."""
    for i, row in enumerate(rows):
        row.update(dict.fromkeys(null_features), var_2=(0.0, -0.0, 1.5)[i % 3])
        if i % 3 == 0:
            row["var_68"] = 7.25
        if i % 40 == 0:
            row["var_6"] = row["var_133"] = NOT_FINITE[i // 40 % 4]
    non_finite_rows = [
        rows[i] | dict.fromkeys(RAW_FEATURES, value) | {"id_code": f"{prefix}_{value}"}
        for i, value in enumerate(NOT_FINITE)
    ]
    single_value_row = non_finite_rows[0] | {
        "id_code": f'{prefix} "é", \\',
        "var_7": 2.5,
    }
    return [*rows, *non_finite_rows, single_value_row]


def _add_oof_score_edge_cases(rows: Rows) -> Rows:
    edge_cases = [("base", f"train_{value}", value) for value in NOT_FINITE]
    edge_cases += [
        ("single", "train_0", -0.0),
        ("strangers", "nobody", 0.5),
        ("BASE", "train_1", 2.5),
    ]
    return rows + 2 * [
        {
            "run_name": run_name,
            "id_code": row_id,
            "prediction": score,
            "train_prediction": score,
        }
        for run_name, row_id, score in edge_cases
    ]


def _add_test_score_edge_cases(rows: Rows) -> Rows:
    edge_cases = [(f"test_{value}", value) for value in NOT_FINITE] + [
        ('test "é", \\', 1e-300)
    ]
    return rows + 2 * [
        {"run_name": "base", "id_code": row_id, "prediction": score}
        for row_id, score in edge_cases
    ]


def _add_score_template_edge_cases(rows: Rows) -> Rows:
    ids = ["test_inf", 'test "é", \\', " padded ", "two\nlines", ""]
    return rows + [{"id_code": row_id, "target": None} for row_id in ids]


def _add_saved_run_edge_cases(rows: Rows) -> Rows:
    return rows + [
        {"run_name": "single", "params_json": "{"},
        {"run_name": "strangers"},
    ]


def _add_card_payment_edge_cases(rows: Rows) -> Rows:
    for row in rows:
        if row["payment_id"] % 3 == 0 and row["merchant_id"] is not None:
            row.update(merchant_id=1, terminal_id=1, category_code=1)
    edge_cases = [(-1, value) for value in NOT_FINITE] + [
        (-2, -0.0),
        (-3, 0.1),
        (-3, 0.1),
        (1, math.nan),
    ]
    return rows + 2 * [
        {
            "payment_id": -i,
            "card_id": 1,
            "merchant_id": merchant_id,
            "amount": amount,
            "paid_at": _MOMENT,
        }
        for i, (merchant_id, amount) in enumerate(edge_cases, 1)
    ]


def _add_tuning_trial_edge_cases(rows: Rows) -> Rows:
    """Add searches whose best trial has unusual or malformed JSON, with a valid runner-up."""
    json_strings = [
        '{"num_leaves": 3e1, "max_depth": -2.9, "max_bin": 1e12, "lambda_l1": "0.5"}',
        '{"Num_Leaves": 4, "learning_rate": 1, "bagging_freq": true, "max_bin": [1]}',
        '{"learning_rate": null, "lambda_l2": {"lambda_l2": 1}, "max_depth": 2147483647.5}',
        '{"lambda_l1": 0.12345678901234567890123456789012345678901234567890, "seal": 1}',
        " \n{}\t",
        '{"num_leaves": 5} trailing',
        '{"num_leaves": 5},{"num_leaves": 6}',
        '[{"num_leaves": 5}]',
        "{'num_leaves': 5}",
        '{"num_leaves": 5',
        "null",
        "7",
        "",
    ]
    for search_no, json_string in enumerate(json_strings, 1):
        for trial_no, (params, auc) in enumerate(
            [(json_string, 0.9), ('{"max_bin": 9}', 0.9)]
        ):
            ids = {
                "trial_id": -2 * search_no - trial_no,
                "search_id": -search_no,
                "trial_no": trial_no,
            }
            rows.append(ids | {"params_json": params, "cv_auc": auc, "train_auc": auc})
    failed_trial = {
        "trial_id": 0,
        "search_id": -1,
        "trial_no": 9,
        "cv_auc": math.inf,
        "train_auc": 1.0,
    }
    return [*rows, failed_trial, failed_trial]


def _add_csv_line_edge_cases(rows: Rows) -> Rows:
    """Add deliberately malformed CSV lines, in files with and without a header."""
    trailing_fields = ",1.5" * (len(RAW_FEATURES) - 1)
    fields = [*"1. .5 . +1E3 1e999 1d 0x1 Infinity nan ٣".split(), "1 2", "1\n", "\f1"]
    train_lines = [",".join(["ID_code", "target", *RAW_FEATURES])]
    train_lines += [
        f"odd_{i},1,{field}{trailing_fields}" for i, field in enumerate(fields)
    ]
    train_lines += [
        f" \t,0,1{trailing_fields}",
        f"a,01,1{trailing_fields}",
        f"a,1.0,x{trailing_fields}",
        " \r",
        ",",
        " ID_code ,1",
    ]
    train_lines += [
        "blank,0" + ", NA" * len(RAW_FEATURES),
        f"odd_0,0,{trailing_fields}",
    ]
    lines_by_file = {
        "train_odd.csv": train_lines,
        "Train_headless.csv": [None, f"odd_0,2{trailing_fields}"],
        "counts.csv": [
            "a,b,c,a",
            "1,1,,x",
            "-2,1234567890123456789,NA,3",
            "a, b,c,a\r",
        ],
        "empty.csv": ["only, header"],
    }
    return rows + [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "written_at": _MOMENT,
        }
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _add_document_edge_cases(rows: Rows) -> Rows:
    texts = [None, "", "a b c", "ÄPFEL äpfel_2 ½½ 漢字 𝒳𝒴 𝒵 x-ray", "again " * 5000]
    return rows + [{"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)]
