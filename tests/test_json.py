"""JSON handling against Python's own parser. The corrupt texts are made up for the tests."""

import json
import random
from logmill.plans.json_checks import infer_fields, detect_schema_drift
from logmill.record import LOG_FIELDS, RAW_SCHEMA, SNAPSHOT_FILE_SCHEMA
from logmill.sources.json_files import (
    parse_files,
    parse_lines,
    parse_lines_inferred,
    read_json,
    unpack_files,
)
from tests.builders import RUN_TIME, Log, make_df
from tests.comparison import to_multiset
from tests.odd_rows import as_json


def make_corrupted_json(count: int) -> list[str]:
    """Return seed documents plus variants that are truncated or have a JSON fragment inserted."""
    rng = random.Random(7)
    record = '{"log_id": "a\\u00e9", "user_id": 7, "version": 2.10, "other": {"b": [1e3, null]}}'
    seed_documents = [
        record,
        f"[{record},\n {record}]",
        f"{record}\n{record}",
        "[]",
        "{}",
        " ",
    ]
    fragments = [*"[]{},:'\n", '"x"', "null", "NaN", "{}", ',{"_seal":1}]']
    texts = list(seed_documents)
    while len(texts) < count:
        text = rng.choice(seed_documents)
        position = rng.choice([0, len(text), rng.randrange(len(text))])
        suffix = rng.choice([rng.choice(fragments) + text[position:]] * 3 + [""])
        texts.append(text[:position] + suffix)
    return texts


def parse_strictly(text: str, whole: bool) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_constant=reject_constant, parse_int=str, parse_float=str
    )
    try:
        return decoder.decode(text) if whole else decoder.raw_decode(text.lstrip())[0]
    except ValueError:
        return None


def is_object_array(value: object) -> bool:
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def parse_file_records(text: str) -> list[tuple]:
    value = parse_strictly(text, whole=False) if text.strip() else []
    records = (
        value if is_object_array(value) else [value if isinstance(value, dict) else {}]
    )
    return [tuple(record.get(name) for name in LOG_FIELDS) for record in records]


def test_parse_files_returns_records_from_first_json_value(spark):
    texts = make_corrupted_json(1500)
    files_df = make_df(spark, enumerate(texts), "file_id bigint, content string")
    expected = [
        (n, *record)
        for n, text in enumerate(texts)
        for record in parse_file_records(text)
    ]
    assert to_multiset(parse_files(files_df, "content", RAW_SCHEMA)) == to_multiset(
        expected
    )


def test_unpacked_files_parse_the_same_as_archived_files(spark, tmp_path):
    texts = make_corrupted_json(200)
    files_df = make_df(
        spark, [(n, "raw", text) for n, text in enumerate(texts)], "log_files"
    )
    unpack_files(files_df, str(tmp_path))
    records_df = read_json(spark, str(tmp_path), SNAPSHOT_FILE_SCHEMA, whole_files=True)
    expected = [
        (*record, "raw") for text in texts for record in parse_file_records(text)
    ]
    assert to_multiset(records_df) == to_multiset(expected)


def test_json_lines_are_fully_read_only_in_line_mode(spark, tmp_path):
    (tmp_path / "logs.json").write_text(f"{as_json(Log('a'))}\n{as_json(Log('b'))}\n")
    assert read_json(spark, str(tmp_path), RAW_SCHEMA, whole_files=True).collect() == [
        Log("a")
    ]
    line_mode_df = read_json(spark, str(tmp_path), RAW_SCHEMA, whole_files=False)
    assert line_mode_df.collect() == [Log("a"), Log("b")]


def test_inferred_schema_covers_every_line(spark):
    payloads = [
        '{"b": 1, "a": "x"}',
        '{\n"b": 2.5,\n"c": {"d": [true]}}',
        '{"a": 1} x',
        None,
    ]
    parsed_df = parse_lines_inferred(
        make_df(spark, zip(payloads), "payload string"), "payload"
    )
    assert parsed_df.dtypes == [
        ("a", "string"),
        ("b", "double"),
        ("c", "struct<d:array<boolean>>"),
    ]
    assert parsed_df.orderBy("b").collect() == [
        ("x", 1.0, None),
        (None, 2.5, ([True],)),
    ]


def test_schema_inference_resolves_case_insensitive_name_collisions(spark):
    payload = '{"Status": "up", "status": 2, "line_id": true}'
    lines_df = make_df(spark, [(1, payload)], "line_id bigint, payload string")
    [row] = parse_lines_inferred(lines_df, "payload").collect()
    assert row.asDict() == {
        "line_id": 1,
        "Status": "up",
        "status_": 2,
        "line_id_": True,
    }


def test_all_readers_preserve_number_formatting(spark, tmp_path):
    numbers = [
        "2.10",
        "1e3",
        "-1.0E+02",
        "12345678901234567890.5",
        "-0",
        "1e999",
        "10",
        "-7",
    ]
    values = [*numbers, '[2.10,{"k":-0.50},"1.10"]', "true"]
    texts = [
        f'{{"action": "a\\": 1.10, \\\\", "version" :\n{value} }}' for value in values
    ]
    expected = to_multiset(('a": 1.10, \\', value) for value in values)
    files_df = make_df(
        spark, [(n, "raw", text) for n, text in enumerate(texts)], "log_files"
    )
    unpack_files(files_df, str(tmp_path))
    for records_df in (
        read_json(spark, str(tmp_path), RAW_SCHEMA, whole_files=True),
        parse_files(files_df, "content", RAW_SCHEMA),
        parse_lines(files_df, "content", RAW_SCHEMA),
    ):
        assert to_multiset(records_df.select("action", "version")) == expected


def test_parse_lines_drops_lines_with_malformed_numbers(spark):
    invalid_fields = [
        '"b": 01.5',
        '"b": 1.',
        '"b": 1.5.5',
        '"b": --1.5',
        '"b": +1.5',
        "1.5: 2",
        '"b": 1e',
    ]
    lines_df = make_df(
        spark,
        [(f'{{"a": 1.50, {field}}}',) for field in invalid_fields],
        "payload string",
    )
    assert parse_lines(lines_df, "payload", RAW_SCHEMA).isEmpty()


def test_schema_checks_accept_duplicate_nested_keys(spark):
    payload = (
        '{"log_id":"z","only_here":1,"ctx":{"k":1,"k":2},"quoted":"true","bare":true}'
    )
    lines_df = make_df(spark, [(1, RUN_TIME, payload)], "log_lines")
    assert dict(infer_fields(lines_df).drop("filled_rows").collect()) == {
        "log_id": "string",
        "only_here": "bigint",
        "ctx": "struct",
        "quoted": "string",
        "bare": "boolean",
    }
    assert to_multiset(detect_schema_drift(lines_df).select("problem")) == {
        ("missing",): 7,
        ("unexpected",): 4,
    }
