"""Extract typed columns from JSON or flat string columns, using a declared list of paths and types."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.text import empty_to_null

TEXT = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
# Array elements and map values are read as variants, so that one unexpected type can't invalidate the others.
ANY = VariantType()
LIST = ArrayType(ANY)
OBJECT = MapType(TEXT, ANY)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomized so that a sender can't craft a body that spoofs the wrapper it is parsed in.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


@dataclass(frozen=True)
class ColumnSpec:
    """Specification of one output column.

    ``path`` is a ``/``-separated list of JSON keys, or the name of a flat string column. Without a
    ``transform``, the value is read as ``data_type``. Otherwise it is read as ``read_as`` and the
    transform's result is cast to ``data_type``. An ``encrypted`` value is decrypted first.
    """

    name: str
    path: str
    data_type: DataType = TEXT
    transform: Callable[[Column], Column] | None = None
    read_as: DataType = TEXT
    encrypted: bool = False

    def named(self, name: str) -> "ColumnSpec":
        return replace(self, name=name)

    @property
    def field(self) -> tuple[str, DataType]:
        """The path and type of the source field, which several columns can share."""
        return self.path, self.read_as if self.transform else self.data_type

    def finish(self, value: Column) -> Column:
        return (
            self.transform(value).cast(self.data_type) if self.transform else value
        ).alias(self.name)


def build_schema(specs: Sequence[ColumnSpec]) -> StructType:
    return StructType([StructField(spec.name, spec.data_type) for spec in specs])


def read_flat_fields(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Select the declared columns from a flat table of strings, treating empty strings as null."""
    return df.select([spec.finish(empty_to_null(df[spec.path])) for spec in specs])


def read_json_fields(
    df: DataFrame, specs: Sequence[ColumnSpec], key: PartnerKey | None = None
) -> DataFrame:
    """Add the declared columns parsed from ``body``, and a ``readable`` flag for whether it is a JSON object.

    A column is null if its path is missing or has a different type; the row's other columns are not
    affected. Only the declared paths are materialized, and the rest of the body is skipped. For duplicate
    keys the last value is used. Spark only supports that through a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    trees: list[dict] = []
    values = {}
    for path, data_type in dict.fromkeys(spec.field for spec in specs):
        keys = path.split("/")
        values[path, data_type] = reduce(
            getitem, keys, F.col(f"_document{_add_schema_path(trees, keys, data_type)}")
        )

    parsed = df
    for index, tree in enumerate(trees):
        parsed = evaluate_once(
            parsed, f"_document{index}", _parse_body(_tree_to_struct(tree))
        )

    decrypted = {}
    for field in dict.fromkeys(spec.field for spec in specs if spec.encrypted):
        if key is None:
            raise ValueError(f"reading {field[0]} needs the partner key")
        name = f"_plain{len(decrypted)}"
        parsed, decrypted[field] = evaluate_once(
            parsed, name, key.decrypt(values[field])
        ), F.col(name)

    output_cols = [
        spec.finish((decrypted if spec.encrypted else values)[spec.field])
        for spec in specs
    ]
    return parsed.select(
        *df.columns, F.isnotnull("_document0").alias("readable"), *output_cols
    )


def quoted_column(name: str) -> Column:
    """Reference a column whose name may contain dots, backticks or other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def caseless(name: str) -> str:
    """Normalize case so that column or field names that Spark treats as identical compare equal."""
    return "".join(character.upper()[0].lower()[0] for character in name)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator; a plain projection would be inlined into filters and aggregates."""
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def _parse_body(schema: StructType) -> Column:
    """Parse ``body`` into a struct, or null unless it is exactly one well-formed JSON object.

    Spark returns partial results for truncated JSON and ignores anything after the first value. To detect
    both, the body is wrapped in an array with a sentinel, which must parse as the second and last element.
    That check fails if the body is truncated, has trailing content or closes the array itself.
    Spark also keeps parsing after a type mismatch, and can skip an invalid character the same way,
    so the few bodies with any parse error are validated again without extracting their fields.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        "body",
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}],"complete":true}}'),
    )
    array_type = ArrayType(StructType([*schema, StructField(_SENTINEL_FIELD, BOOLEAN)]))
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_FIELD, array_type)
        .add("complete", BOOLEAN)
        .add("fault", TEXT)
    )
    is_well_formed = F.from_json(wrapped, "complete boolean", _JSON_OPTIONS)["complete"]

    def extract_document(parsed: Column) -> Column:
        documents = parsed[_SENTINEL_FIELD]
        is_complete = (
            parsed["complete"]
            & (F.size(documents) == 2)
            & F.get(documents, 1)[_SENTINEL_FIELD]
        )
        return F.when(
            is_complete & (parsed["fault"].isNull() | is_well_formed),
            F.get(documents, 0),
        )

    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, wrapper_schema, _JSON_OPTIONS)),
            extract_document,
        ),
        0,
    )


def _add_schema_path(trees: list[dict], keys: list[str], data_type: DataType) -> int:
    """Add a path to the first compatible schema tree, and return that tree's index.

    Usually there is one tree, and therefore one parse. Another is needed only if a path is declared with two
    types, as both a leaf and a parent, or with a sibling key that differs only in case.
    """
    index = next(
        (
            i
            for i, tree in enumerate(trees)
            if _is_path_compatible(tree, keys, data_type)
        ),
        len(trees),
    )
    if index == len(trees):
        trees.append({})
    parent = reduce(
        lambda tree, name: tree.setdefault(name, {}), keys[:-1], trees[index]
    )
    parent[keys[-1]] = data_type
    return index


def _is_path_compatible(tree: dict, keys: list[str], data_type: DataType) -> bool:
    name, *remaining_keys = keys
    if name not in tree:
        return caseless(name) not in map(caseless, tree)
    if remaining_keys:
        return isinstance(tree[name], dict) and _is_path_compatible(
            tree[name], remaining_keys, data_type
        )
    return tree[name] == data_type


def _tree_to_struct(tree: dict) -> StructType:
    return StructType(
        [
            StructField(name, _tree_to_struct(node) if isinstance(node, dict) else node)
            for name, node in tree.items()
        ]
    )
