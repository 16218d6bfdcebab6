"""Tests for parsing JSON payloads and CSV files. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from crossline import schemas
from crossline.sources.csv_bars import (
    get_invalid_lines,
    get_valid_lines,
    parse_lines,
    read_bar_files,
)
from crossline.sources.payloads import decode_payloads, parse_quotes
from tests.support import assert_same_rows, collect_column, frame, slot_time

ONE_BAR = '{"historicalData":[{"date":1764248400,"close":11}]}'
EXPECTED_REASONS = {
    ONE_BAR: None,
    f" \n{ONE_BAR}\t": None,
    '{"historicalData":[null]}': None,
    '{"historicalData":[1,"x"]}': None,
    '{"a":1,"a":2,"_seal":[],"_unfit":"x","values":3,"historicalData":[{}]}': None,
    '{"historicalData":[]}': "empty",
    "{}": "missing",
    '{"historicalData":"[{}]"}': "missing",
    '{"historicalData":{"close":[1]}}': "missing",
    '{"historicaldata":[{}]}': "missing",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    '""': "malformed",
    ONE_BAR[:-1]: "malformed",
    f"[{ONE_BAR}]": "malformed",
    f"{ONE_BAR}{ONE_BAR}": "malformed",
    f"{ONE_BAR},{ONE_BAR}": "malformed",
    f"{ONE_BAR}]}}": "malformed",
    f"\ufeff{ONE_BAR}": "malformed",
    ONE_BAR.replace("11", "NaN"): "malformed",
    ONE_BAR.replace("11", "011"): "malformed",
    ONE_BAR.replace("11", "11,"): "malformed",
    ONE_BAR.replace('"', "'"): "malformed",
}


def make_payloads_df(spark, *bodies, error=None):
    rows = [
        (request_id, slot_time(0), "A", body, error)
        for request_id, body in enumerate(bodies)
    ]
    return frame(spark, rows, schemas.QUOTE_PAYLOADS_SCHEMA)


def test_decode_accepts_only_well_formed_objects_with_bars(spark):
    decoded_df = decode_payloads(make_payloads_df(spark, *EXPECTED_REASONS))
    assert dict(decoded_df.select("body", "reason").collect()) == EXPECTED_REASONS


def test_failed_request_yields_no_bars_even_with_valid_body(spark):
    decoded_row = decode_payloads(
        make_payloads_df(spark, ONE_BAR, error="HTTP 429")
    ).first()
    assert (decoded_row.bars, decoded_row.reason) == (None, "request_failed")


def test_invalid_field_or_element_does_not_affect_others(spark):
    body = """{"historicalData": [
        {"volume": 5.0, "extra": {"close": 1}, "close": "11", "open": 10, "date": 1764248400},
        7, "{\\"close\\": 3}", [{"close": 4}],
        {"date": 1764248400.0, "Close": 1, "low": true, "high": 1.2e1, "cl\\u006fse": 2}]}"""
    bars_df = parse_quotes(make_payloads_df(spark, body)).select(
        "bar_no", *schemas.BAR_COLUMNS[1:]
    )
    assert_same_rows(
        bars_df.collect(),
        [
            (1, slot_time(0), 10.0, None, None, None, 5),
            *[(bar_no, *[None] * 6) for bar_no in (2, 3, 4)],
            (5, None, None, 12.0, None, 2.0, None),
        ],
    )


VOLUMES = {
    "500.0": 500,
    "-7.9": -7,
    "5e2": 500,
    "9007199254740993": 2**53 + 1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "1e400": None,
}


def test_json_volumes_are_exact_up_to_64_bits(spark):
    bodies = [f'{{"historicalData":[{{"volume":{text}}}]}}' for text in VOLUMES]
    actual = collect_column(
        parse_quotes(make_payloads_df(spark, *bodies)), "volume", ["request_id"]
    )
    assert actual == list(VOLUMES.values())


def test_csv_volumes_are_exact_up_to_64_bits(spark):
    content = "\n".join(f"{slot_time(0)},1,1,1,1,{text}" for text in VOLUMES)
    lines_df = parse_lines(frame(spark, [(1, "A", content)], schemas.BAR_FILES_SCHEMA))
    assert collect_column(lines_df, "volume", ["line_no"]) == list(VOLUMES.values())


def test_array_field_is_configurable(spark):
    payloads_df = make_payloads_df(
        spark, ONE_BAR, '{"prices":[{"close":1},{"close":"-"}]}'
    )
    assert collect_column(parse_quotes(payloads_df, "prices"), "close", ["bar_no"]) == [
        1.0,
        None,
    ]


@pytest.mark.parametrize(
    "long_file_bytes", [1_000_000, 10], ids=["short file", "long file"]
)
def test_parse_lines_assigns_line_numbers_and_rejection_reasons(
    spark, monkeypatch, long_file_bytes
):
    monkeypatch.setattr("crossline.sources.csv_bars.LONG_FILE_BYTES", long_file_bytes)
    lines = [
        "\ufefftime,open,high,low,close,volume",
        " 2025-11-27T13:00:00 , n/d ,, 1e999 , +.5e1 ,500.0",
        "",
        "time, open, high, low, close, volume",
        "2025-02-29 13:00:00,1,1,1,1,1",
        "2025-11-27 13:30:00,1,1,1,NaN,1",
        "2025-11-27 13:30:00,1,1,1,1",
        "2024-02-29 23:59:59,1,1,1,-2.,1",
    ]
    parsed_df = parse_lines(
        frame(spark, [(7, "A", "\r\n".join(lines))], schemas.BAR_FILES_SCHEMA)
    )
    assert_same_rows(
        get_valid_lines(parsed_df).collect(),
        [
            (7, 2, "A", slot_time(0), None, None, None, 5.0, 500),
            (7, 8, "A", datetime(2024, 2, 29, 23, 59, 59), 1.0, 1.0, 1.0, -2.0, 1),
        ],
    )
    reasons = dict(get_invalid_lines(parsed_df).select("line_no", "reason").collect())
    assert reasons == {5: "invalid_time", 6: "invalid_close", 7: "wrong_field_count"}


def test_ticker_and_file_id_are_parsed_from_file_name(spark, tmp_path):
    for name in ("AAAA3.csv", "AAAA3_12.csv", "B_B B_3.csv", "notes.txt"):
        (tmp_path / name).write_bytes(b"caf\xe9")
    actual = read_bar_files(spark, str(tmp_path)).select("file_id", "ticker").collect()
    assert_same_rows(actual, [(0, "AAAA3"), (12, "AAAA3"), (3, "B_B B")])
