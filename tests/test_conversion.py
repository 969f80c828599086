"""Test extraction of declared fields from JSON bodies. The malformed bodies are synthetic."""

import json

import pytest

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import CONTAINER, select_pings
from beaconframe.catalog.tables import ADDON_TABLE, EXPERIMENT_TABLE
from beaconframe.operators.conversion import BOOLEAN, LONG, ColumnSpec, read_json_fields
from beaconframe.plans.quality.inventory import (
    build_field_inventory,
    filter_parseable_pings,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import PARTNER, addon_ping, frame, upload


def read(spark, bodies, *columns):
    parsed_df = read_json_fields(frame(spark, "pings", map(upload, bodies)), columns)
    return [
        tuple(row)
        for row in parsed_df.select(
            "readable", *(column.name for column in columns)
        ).collect()
    ]


def inventory(spark, bodies):
    inventory_df = build_field_inventory(
        filter_parseable_pings(frame(spark, "pings", map(upload, bodies)))
    )
    return inventory_df.select("field_path", "json_type", "ping_count")


def test_readable_requires_single_well_formed_json_object(spark):
    valid_json = '{"a": "x"}'
    unreadable = [
        None,
        "",
        "null",
        "5",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"{valid_json} x",
    ]
    unreadable += [
        valid_json + "}",
        valid_json + "]}",
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": "x", "n": NaN}',
        '{"a": "x", "o": {',
    ]
    unreadable += [
        valid_json + '],"x":[1',
        valid_json + '],"complete":true} junk',
        f'{valid_json}],"documents":[{valid_json}',
        '{"a":[1',
    ]
    assert read(spark, unreadable, ColumnSpec("a", "a")) == [(False, None)] * len(
        unreadable
    )
    assert read(spark, [f" {valid_json}\n", "{}"], ColumnSpec("a", "a")) == [
        (True, "x"),
        (True, None),
    ]


def test_readable_matches_strict_parser_on_truncated_or_mutated_json(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = addon_ping(addons={PARTNER: {"version": "1.2"}, "other": [1]})["body"]
    bodies = [
        mutated
        for i in range(len(valid_json))
        for char in ["", *'{}[],:"\\/e1\0']
        for mutated in (
            valid_json[:i] + char,
            valid_json[:i] + char + valid_json[i:],
            valid_json[:i] + char + valid_json[i + 1 :],
        )
    ]
    actual = read(spark, bodies, *ADDON_TABLE.columns)
    assert [
        body
        for body, (readable, *_) in zip(bodies, actual)
        if readable != is_json_object(body)
    ] == []


def test_type_mismatch_nulls_only_affected_column(spark):
    invalid_values = ["3", "", "true", 1.0, 2**63, [1], {"n": 1}]
    columns = (
        ColumnSpec("n", "inner/n", LONG),
        ColumnSpec("flag", "flag", BOOLEAN),
        ColumnSpec("last", "last"),
    )
    bodies = [
        {"inner": inner, "flag": value, "last": "kept"}
        for value in invalid_values
        for inner in ({"n": value}, [value])
    ]
    assert read(spark, bodies, *columns) == [(True, None, None, "kept")] * len(bodies)


def test_paths_may_overlap_differ_in_case_and_contain_special_characters(spark):
    columns = [
        ColumnSpec("number", "a/b", LONG),
        ColumnSpec("flag", "a/b", BOOLEAN),
        ColumnSpec("deeper", "a/b/c", LONG),
        ColumnSpec("upper", "A/b"),
        ColumnSpec("odd", "x@y.z/`q` 'r'"),
    ]
    bodies = [
        {"a": {"b": 1}, "A": {"b": "up"}},
        {"a": {"b": {"c": 2}}, "x@y.z": {"`q` 'r'": "found"}},
    ]
    assert read(spark, bodies, *columns) == [
        (True, 1, None, None, "up", None),
        (True, None, None, 2, None, "found"),
    ]


def test_select_pings_matches_unicode_escaped_test_name(spark):
    uploads_df = frame(
        spark,
        "pings",
        [upload('{"payload": {"test": "\\u0040testpilot\\u002dcontainers"}}')],
    )
    assert select_pings(uploads_df, [CONTAINER]).count() == 1


def test_has_addon_is_null_without_addons_object(spark):
    cases = [
        (None, None, None),
        ([], None, None),
        ({}, False, None),
        ({"other": {"version": "9"}}, False, None),
        ({PARTNER: None}, True, None),
        ({"other": 5, PARTNER: {"version": "1.2"}}, True, "1.2"),
    ]
    uploads_df = frame(
        spark, "pings", [addon_ping(addons=addons) for addons, *_ in cases]
    )
    actual = (
        ADDON_TABLE.convert(uploads_df).select("has_addon", "partner_version").collect()
    )
    assert [tuple(row) for row in actual] == [row[1:] for row in cases]


def test_encrypted_columns_require_partner_key(spark):
    uploads_df = frame(spark, "pings", [])
    with pytest.raises(ValueError, match="partner key"):
        EXPERIMENT_TABLE.convert(uploads_df)
    assert (
        fields.PARTNER_ID.name
        not in EXPERIMENT_TABLE.without_decrypted_columns().convert(uploads_df).columns
    )


def test_inventory_traverses_nested_objects_and_keeps_last_duplicate_key(spark):
    body = (
        '{"twice": 1, "twice": "text", '
        + '"k": {' * 10
        + '"end": [{"unseen": 1}]'
        + "}" * 11
    )
    inventory_df = inventory(spark, [body] * 2)
    nested_rows = [("/".join("k" * depth), "object", 2) for depth in range(1, 11)]
    assert_same_rows(
        inventory_df,
        [("twice", "string", 2), *nested_rows, ("k/" * 10 + "end", "array", 2)],
    )


def test_inventory_skips_invalid_json_and_handles_unpaired_surrogate(spark):
    bodies = [
        '{"n": NaN}',
        '{"a": 1} x',
        "[" * 100_000,
        '{"\\ud83d": 1e999, "big": ' + "9" * 900 + "}",
    ]
    assert_same_rows(
        inventory(spark, bodies), [("?", "number", 1), ("big", "number", 1)]
    )


def test_inventory_counts_ping_once_per_path_and_handles_deep_nesting(spark):
    inventory_df = inventory(
        spark,
        [
            '{"a/b": 1, "a": {"b": 2}, "": {" ": null}}',
            '{"k":' * 300 + "true" + "}" * 300,
        ],
    )
    nested_rows = [
        ("/".join("k" * depth), "object" if depth < 300 else "boolean", 1)
        for depth in range(1, 301)
    ]
    assert_same_rows(
        inventory_df,
        [
            ("a/b", "number", 1),
            ("a", "object", 1),
            ("", "object", 1),
            ("/ ", "null", 1),
            *nested_rows,
        ],
    )
