"""Verbatim extraction of JSON object members, for the rare inputs that Spark's parser alters or rejects."""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RFC 8259 tokens, and the object and array grammar, where "s" is a string and "v" is any other value.
_TOKEN = re.compile(
    r'(?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<v>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
    r"|[\[\]{}:,]|(?P<stray>[^ \t\r\n])"
)
_CONTAINER = re.compile(r"\{(?:s:[sv](?:,s:[sv])*+)?\}|\[(?:[sv](?:,[sv])*+)?\]")


def extract_json_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named members into a struct, decoding strings and keeping other values verbatim.

    Returns null unless the input is a single JSON object. Nesting depth and the length of keys and numbers
    are unlimited. This runs as a Python UDF, so pass null for rows that ``from_json`` can handle.
    """
    members_type = pa.struct([(name, pa.string()) for name in names])

    @F.arrow_udf(", ".join(f"{name} string" for name in names))
    def read_members(texts: pa.Array) -> pa.Array:
        not_null = texts.is_valid().to_numpy(zero_copy_only=False)
        parsed = pa.array(
            [None, *map(_parse_members, texts.drop_null().to_pylist())], members_type
        )
        return parsed.take(not_null.cumsum() * not_null)

    return read_members(text)


def _parse_members(text: str) -> dict[str, str | None] | None:
    # One entry per open object or array, listing the (kind, start, end) of each element parsed so far.
    stack = [[]]
    for token in _TOKEN.finditer(text):
        kind = token.lastgroup or token[0]
        if kind == "stray":
            return None
        if kind in "{[":
            stack.append([])
        stack[-1].append((kind, *token.span()))
        if kind in "}]":
            elements = stack.pop()
            if not _CONTAINER.fullmatch("".join(element[0] for element in elements)):
                return None
            stack[-1].append(("v", elements[0][1], token.end()))
    if len(stack) > 1 or len(stack[0]) != 1 or not text.lstrip().startswith("{"):
        return None
    keys_and_values = [
        _decode_value(text[start:end]) for _, start, end in elements[1:-1:2]
    ]
    return dict(zip(keys_and_values[::2], keys_and_values[1::2]))


def _decode_value(raw_value: str) -> str | None:
    if raw_value.startswith('"'):
        return json.loads(raw_value).encode(errors="replace").decode()
    return None if raw_value == "null" else raw_value
