"""Parse composite alarm rules into AND/OR gates. Rule text is only tokenized, never executed as code."""

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from opsframe.plans.alarms.history import ALARM, INSUFFICIENT_DATA, STATES

# ID of the gate that determines the alarm's state. A metric alarm is treated as a single output gate.
OUTPUT_GATE = 0

_GATE_INPUTS_SCHEMA = "array<struct<gate: int, missing: int, input: string, input_gate: int, state: string, sign: int>>"
_TOKEN = re.compile(rf"({'|'.join(STATES)}) *\( *([^ ()]*) *\)|NOT|AND|OR|\S")


class _Operand(NamedTuple):
    """A state predicate on an alarm, or on a gate in the same rule if `input` is None. A sign of -1 negates it."""

    input: str | None
    input_gate: int
    state: str
    sign: int


def parse_gate_inputs(rule_text: Column) -> Column:
    """Parse a rule into an array with one entry per gate input, or null if the rule is invalid.

    All inputs start as INSUFFICIENT_DATA. A gate is in ALARM once its count of true inputs has grown by `missing`.
    """

    @pandas_udf(_GATE_INPUTS_SCHEMA)
    def parse_rules(texts: pd.Series) -> pd.Series:
        return texts.map({text: _wires(text) for text in texts.unique()}.get)

    return parse_rules(rule_text)


def _wires(rule_text: str) -> list[dict] | None:
    edges: list[dict] = []

    def add_gate(
        operands: list[_Operand], required: int, gate_id: int | None = None
    ) -> _Operand:
        if len(operands) == 1 and gate_id is None:
            return operands[0]
        gate_id = len(edges) + 1 if gate_id is None else gate_id
        initial_count = sum(
            (operand.state == INSUFFICIENT_DATA) == (operand.sign > 0)
            for operand in operands
        )
        edges.extend(
            {"gate": gate_id, "missing": required - initial_count, **operand._asdict()}
            for operand in operands
        )
        return _Operand(None, gate_id, ALARM, 1)

    # `terms` holds the OR terms of the innermost open parenthesis. Each term is a list of operands combined with AND.
    stack, terms, sign, expects_operand = [], [[]], 1, True
    for token in _TOKEN.finditer(f"({rule_text})"):
        if expects_operand and token[0] == "NOT":
            sign = -sign
        elif expects_operand and token[0] == "(":
            stack.append((terms, sign))
            terms, sign = [[]], 1
        elif expects_operand and token[1]:
            terms[-1].append(_Operand(token[2], OUTPUT_GATE, token[1], sign))
            sign, expects_operand = 1, False
        elif expects_operand or not stack or token[0] not in ("AND", "OR", ")"):
            return None
        elif token[0] == ")":
            group = add_gate([add_gate(term, len(term)) for term in terms], 1)
            terms, outer_sign = stack.pop()
            terms[-1].append(group._replace(sign=group.sign * outer_sign))
        else:
            terms += [[]] if token[0] == "OR" else []
            expects_operand = True
    if stack:
        return None
    (root,) = terms[0]
    if root.input is None and root.sign > 0:
        return [
            edge | {"gate": OUTPUT_GATE} if edge["gate"] == root.input_gate else edge
            for edge in edges
        ]
    add_gate([root], 1, OUTPUT_GATE)
    return edges
