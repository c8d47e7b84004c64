"""Chat logs with tool calls as canonical JSON, one row per message or call.

Calls are joined to their results by conversation and call id. The calls of one message may refer to
each other's results (an argument ``"$<id>"``) and are put in an order in which every call follows
those it needs. Arguments are checked against the tool's JSON schema. No conversation is ever
gathered in one place: ``turn`` and ``place`` sort a conversation's rows.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import map_batches

CALLS = ("conv_id long, turn long, place int, call_id string, name string, arguments string, errors array<string>, "
         "needs array<string>")
_KINDS = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "array": list, "object": dict, "null": type(None)}
_HALVES = re.compile("[\ud800-\udfff]")
#: Tools whose schemas are sent to every task at most.
MAX_TOOLS = 100_000


def _written(text: str) -> str:
    """The text with halves of surrogate pairs, which UTF-8 can't hold, escaped as JSON does."""
    return _HALVES.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _finite(number: str) -> float:
    value = float(number)
    if math.isinf(value):
        raise OverflowError(number)
    return value


def parsed_schema(text: str | None) -> object:
    """A tool's schema; without a readable one any arguments will do."""
    try:
        return json.loads(text or "{}")
    except (ValueError, RecursionError):
        return True


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; whole floats are written as integers."""
    def plain(x: object) -> object:
        if isinstance(x, float) and x.is_integer() and abs(x) < 2**53:
            return int(x)
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        return [plain(v) for v in x] if isinstance(x, list) else x

    return _written(json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def schema_errors(value: object, schema: Mapping | bool, at: str = "arguments") -> list[str]:
    """What breaks a JSON schema of types, enumerations, bounds, required and known properties, and items.

    The schema ``true`` allows everything and ``false`` nothing. Types that JSON doesn't have allow everything.
    """
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    kinds = kinds if all(k in _KINDS for k in kinds) else []
    is_a = lambda kind: isinstance(value, _KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool)) or kind == "integer" and isinstance(value, float) and value.is_integer()
    if kinds and not any(map(is_a, kinds)):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in sorted(value.items()):
            if k in known:
                errors += schema_errors(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{i}]")]
    return errors


def references(value: object) -> set[str]:
    """Call ids that arguments refer to as ``"$<id>"``."""
    if isinstance(value, str):
        return {value[1:]} if value[:1] == "$" and len(value) > 1 else set()
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, inner))


def ordered(needs: Sequence[set[int]]) -> tuple[list[int], set[int]]:
    """An order in which every number follows those it needs, else as given; and those caught in a circle."""
    users: list[list[int]] = [[] for _ in needs]
    for i, needed in enumerate(needs):
        for j in needed:
            users[j].append(i)
    waiting, order = [len(n) for n in needs], [i for i, n in enumerate(needs) if not n]
    for i in order:
        for j in users[i]:
            waiting[j] -= 1
            if not waiting[j]:
                order.append(j)
    stuck = sorted(set(range(len(needs))) - set(order))
    return order + stuck, set(stuck)


def checked_calls(calls: Sequence[Mapping | None] | None, schemas: Mapping[str, Mapping]) -> list[tuple]:
    """The calls of one message in a working order: ``call_id, name, arguments, errors, needs``.

    ``needs`` lists referenced calls outside the message. Of calls that share an id the first can be referred to.
    """
    calls, arguments, errors, refers = [c or {} for c in calls or []], [], [], []
    first = {c["id"]: i for i, c in reversed(list(enumerate(calls))) if c.get("id") is not None}
    for c in calls:
        written, refs = None, set()
        try:
            value = json.loads(c.get("arguments") or "{}", parse_constant=lambda x: x, parse_float=_finite)
            written, refs = canonical(value), references(value)
            wrong = schema_errors(value, schemas[c["name"]]) if c.get("name") in schemas else ["unknown tool"]
        except RecursionError:
            written, refs, wrong = None, set(), ["arguments: nested too deeply"]
        except OverflowError:
            wrong = ["arguments: a number is too large"]
        except ValueError:
            wrong = ["arguments: not JSON"]
        except (AttributeError, TypeError):
            wrong = ["schema: not a JSON schema"]
        arguments.append(written)
        refers.append({_written(r) for r in refs})
        errors.append([_written(e) for e in wrong] + ["no id"] * (c.get("id") is None))
    order, stuck = ordered([{first[r] for r in refs if r in first} for refs in refers])
    return [(calls[i].get("id"), calls[i].get("name"), arguments[i],
             errors[i] + ["refers to itself in a circle"] * (i in stuck), sorted(r for r in refers[i] if r not in first)) for i in order]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Chat rows ``conv_id, turn, place, kind, call_id, errors, json``, sorted by turn and place within a conversation.

    ``messages`` has ``conv_id, turn, role, text, tool_calls array<struct<id, name, arguments>>, tool_call_id``;
    ``tools`` has ``name, parameters`` (a JSON schema). ``kind`` is ``message`` for plain text, ``call`` for a call
    with its result, or ``result`` for a result that no call asked for. The first call and the first
    result of an id belong together; later calls of the same id stay without result and say so in
    ``errors``, later results are kept as kind ``result``. Null ids are never joined. Messages without
    text or calls give ``content`` null. Arguments that are not JSON, nested too deeply or hold a number beyond
    double precision are written as null and named in ``errors``. Empty tables give no rows; other columns are ignored.
    """
    known = tools.filter("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters")).limit(MAX_TOOLS + 1).collect()
    if len(known) > MAX_TOOLS:
        raise ValueError(f"more than {MAX_TOOLS} tools")
    schemas = {r.name: parsed_schema(r.parameters) for r in known}

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(m["conv_id"], m["turn"], place, *call) for m in batch.to_pylist() for place, call in enumerate(checked_calls(m["tool_calls"], schemas), 1)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string()))
        return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                               ["conv_id", "turn", "place", "call_id", "name", "arguments", "errors", "needs"])

    calls = map_batches(messages.filter("size(tool_calls) > 0").select("conv_id", "turn", "tool_calls"), check, CALLS)
    ids = ["conv_id", "call_id"]
    first_call = calls.filter("call_id is not null").groupBy(*ids).agg(F.min(F.struct("turn", "place")).alias("first"))
    results = messages.filter("role = 'tool'").select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), F.col("text").alias("result"))
    first_result = results.filter("call_id is not null").groupBy(*ids).agg(F.min(F.struct("turn", "result")).alias("answer"), F.count(F.lit(1)).alias("n"))
    missing = (calls.select("conv_id", "turn", "place", F.explode("needs").alias("call_id")).join(first_call, ids, "left")
               .filter(F.coalesce(F.col("first.turn") >= F.col("turn"), F.lit(True)))
               .groupBy("conv_id", "turn", "place").agg(F.transform(F.array_sort(F.collect_set("call_id")), lambda i: F.concat(F.lit("needs a later or unknown call: "), i)).alias("missing")))
    linked = first_call.join(first_result, ids, "left").select(*ids, "first", "answer")
    is_first = F.col("first").eqNullSafe(F.struct("turn", "place"))
    none = F.array().cast("array<string>")
    state = F.when(F.col("call_id").isNull(), none).when(~is_first, F.array(F.lit("id used before"))).when(F.col("answer").isNull(), F.array(F.lit("no result"))).otherwise(none)
    asked = calls.join(linked, ids, "left").join(missing, ["conv_id", "turn", "place"], "left").select(
        "conv_id", "turn", "place", F.lit("call").alias("kind"), "call_id", F.concat("errors", state, F.coalesce("missing", none)).alias("errors"),
        F.lit("assistant").alias("role"), F.when(is_first, F.col("answer.result")).alias("text"), "name", "arguments")
    plain = messages.filter("role is null or role <> 'tool'").filter("text is not null or coalesce(size(tool_calls), 0) <= 0").select(
        "conv_id", "turn", F.lit(0).alias("place"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), none.alias("errors"),
        "role", "text", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"))
    answered = first_call.join(first_result, ids).select(*ids, F.col("answer").alias("used"))
    loose = results.join(answered, ids, "left").filter("used is null or not (used <=> struct(turn, result))").select(
        "conv_id", "turn", F.lit(0).alias("place"), F.lit("result").alias("kind"), "call_id", F.array(F.lit("no call waits for it")).alias("errors"),
        F.lit("tool").alias("role"), F.col("result").alias("text"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"))

    def write(batch: pa.RecordBatch) -> pa.RecordBatch:
        def text(r: dict) -> str:
            if r["kind"] == "call":  # the arguments are canonical already
                result, role, call_id, name = (canonical(r[c]) for c in ("text", "role", "call_id", "name"))
                return f'{{"result":{result},"role":{role},"tool_call":{{"arguments":{r["arguments"] or "null"},"id":{call_id},"name":{name}}}}}'
            return canonical({"role": r["role"], "content": r["text"]} | ({"tool_call_id": r["call_id"]} if r["kind"] == "result" else {}))

        kept = batch.select(["conv_id", "turn", "place", "kind", "call_id", "errors"])
        return pa.record_batch([*kept.columns, pa.array(map(text, batch.to_pylist()), pa.string())], [*kept.schema.names, "json"])

    return map_batches(plain.union(asked).union(loose), write, "conv_id long, turn long, place int, kind string, call_id string, errors array<string>, json string")
