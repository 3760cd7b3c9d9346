"""Field profile of landed JSON against a plain recursive walk."""

import json
import random
from collections import Counter, defaultdict

from lakeline.plans.json_files import JSON_SOURCES, field_profile, json_field_profile


def plain_profile(rows):
    """cnt and lines by (source, path, type)."""
    values, lines = Counter(), defaultdict(set)

    def walk(value, path, key):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        if path is not None:
            values[key[0], path, kind] += 1
            lines[key[0], path, kind].add(key)
        if kind == "object":
            for name, inner in value.items():
                walk(inner, name if path is None else f"{path}.{name}", key)
        elif kind == "array":
            for inner in value:
                walk(inner, f"{path}[]", key)
    for n, (source, line) in enumerate(rows):
        try:
            found = json.loads(line.strip(" \t\r\n"), parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError, RecursionError):
            continue
        if isinstance(found, dict):
            walk(found, None, (source, n))
    return {(*key, n, len(lines[key])) for key, n in values.items()}


def profile(df):
    rows = [tuple(r) for r in df.select("source", "path", "type", "cnt", "lines").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_any_depth_repeated_keys_and_empty_values(spark):
    rng = random.Random(4)

    def value(depth):
        kind = rng.randrange(8 if depth else 5)
        if kind < 5:
            return [None, True, rng.random() * 10, rng.randrange(9), "tëxt"][kind]
        if kind < 7:
            return {rng.choice(["a", "A", "a.b", "b", "", "é\n"]): value(depth - 1) for _ in range(rng.randrange(4))}
        return [value(depth - 1) for _ in range(rng.randrange(4))]
    rows = [("x" if k % 3 else "y", json.dumps({"a": value(6), "b": value(3)}, ensure_ascii=bool(k % 2))) for k in range(300)]
    deep = "[" * 40 + "1" + "]" * 40
    rows += [("x", t) for t in ('{"a":1,"a":{"b":[]}}', f' {{"deep":{deep}}}\r', "{}", "{}", "[1]", '{"a":1} {"a":2}', '{"a":1', "", "null", '{"a":NaN}', '{"n":1e400}',
                                '{"a":12345678901234567890123456789012345678901234567890}')]
    assert profile(field_profile(spark.createDataFrame(rows, "source string, line string"))) == plain_profile(rows)


def test_landed_tables_with_odd_rows(spark, data_dir):
    rows = [(source, r.line) for source, table in JSON_SOURCES.items()
            for r in spark.read.parquet(f"{data_dir}/odd/{table}.parquet").select("line").collect()]
    assert profile(json_field_profile(spark, f"{data_dir}/odd")) == plain_profile(rows)


def test_no_objects_at_all(spark):
    assert field_profile(spark.createDataFrame([("x", "no json")], "source string, line string")).count() == 0
