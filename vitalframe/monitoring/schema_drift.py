"""Profile the JSON schemas that the services send, including fields that ingestion ignores."""

from __future__ import annotations

import json
import json.scanner
import sys
from collections import defaultdict
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.catalog import query
from vitalframe.functions.statuses import OK, has_status
from vitalframe.operators.skew import ensure_parallelism
from vitalframe.schemas import RESPONSES
from vitalframe.sources.tables import read_table

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def outline(body: str | None) -> str | None:
    """Return a JSON object's ``[path, type, count]`` entries as JSON, or None for any other input.

    Bodies with the same structure produce identical output. Nesting depth is unbounded, so this
    traversal cannot be a column expression.
    """
    try:
        root = _parse_json(body or "")
    except ValueError:
        return None
    if not isinstance(root, dict):
        return None
    counts = defaultdict(int)
    # Process all values of a path as one batch, which keeps long arrays out of Python loops.
    queue = [(key, [value]) for key, value in root.items()]
    for path, values in queue:
        value_types = set(map(type, values))
        for value_type in value_types:
            matching = (
                values
                if len(value_types) == 1
                else [v for v in values if type(v) is value_type]
            )
            counts[path, _JSON_TYPES[value_type]] += len(matching)
            if value_type is list:
                queue.append((f"{path}[]", list(chain.from_iterable(matching))))
            elif value_type is dict:
                for key in set().union(*matching):
                    queue.append(
                        (
                            f"{path}.{key}",
                            [item[key] for item in matching if key in item],
                        )
                    )
    return json.dumps(
        sorted((*path_and_type, count) for path_and_type, count in counts.items())
    )


def _parse_json(body: str) -> object:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    try:
        return decoder.decode(body)
    except RecursionError:
        # The C scanner recurses on the native stack; the slower Python one is only memory-bound.
        decoder.scan_once, original_limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(original_limit + 2 * len(body))
    try:
        return decoder.decode(body)
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def profile_payload_paths(responses: DataFrame) -> DataFrame:
    """Return how often and when each JSON path and type occurs in successful responses, per feed.

    Bodies are reduced to schema outlines on the map side, once per distinct body in a batch, and
    identical outlines are aggregated before they are exploded.
    """

    @F.pandas_udf("string")
    def outline_udf(bodies: pd.Series) -> pd.Series:
        return bodies.map({body: outline(body) for body in set(bodies)}.get)

    outline_counts = (
        ensure_parallelism(responses.where(has_status(OK)))
        .select(*RESPONSES.key, outline_udf("body").alias("outline"))
        .distinct()
        .groupBy("feed", "outline")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    entry = F.col("entry")
    return (
        outline_counts.withColumn(
            "entry", F.explode(F.from_json("outline", "ARRAY<ARRAY<STRING>>"))
        )
        .groupBy("feed", entry[0].alias("path"), entry[1].alias("json_type"))
        .agg(
            F.sum(entry[2].cast("bigint") * F.col("responses")).alias("occurrences"),
            F.sum("responses").alias("responses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


@query
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type the services send, to detect new, renamed or retyped fields.

    Paths join keys with '.' and mark array elements with '[]', as in ``body.measuregrps[].date``.
    """
    return profile_payload_paths(read_table(spark, data_dir, RESPONSES))
