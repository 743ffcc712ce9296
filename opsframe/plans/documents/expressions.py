"""Parsers for update expressions, key conditions, filters and projections, with name and value placeholders.

An attribute is a bare identifier or a `#name` placeholder resolved from `names`. Dots in a resolved name are literal.
A value is always a `:value` placeholder resolved from `values`. Expressions are parsed with regexes, and names and
values are passed to Spark as literals, which prevents injection. Invalid input raises `ValueError` before any read.
"""

import json
import operator
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_contains, coalesce, lit, struct, when

from opsframe.plans.documents.attributes import (
    NUMBER,
    NUMBER_TEXT,
    OPERAND_TYPE,
    Constant,
    get_attribute,
)

_NAME, _VALUE = r"#\w+|[A-Za-z_]\w*", r":\w+"
_SET_CLAUSE_PATTERN = (
    rf"({_NAME})\s*=\s*({_NAME}|{_VALUE})(?:\s*([+-])\s*({_NAME}|{_VALUE}))?"
)
_RANGE_CONDITION_PATTERNS = (
    rf"(?P<name>{_NAME})\s*(?P<test><=|>=|<|>|=)\s*(?P<first>{_VALUE})",
    rf"(?P<name>{_NAME})\s+(?P<test>BETWEEN)\s+(?P<first>{_VALUE})\s+AND\s+(?P<second>{_VALUE})",
    rf"(?P<test>begins_with)\s*\(\s*(?P<name>{_NAME})\s*,\s*(?P<first>{_VALUE})\s*\)",
)
_OPERAND_PATTERN = rf"(?:{_NAME}|{_VALUE})"
_FILTER_CONDITION_PATTERNS = (
    rf"(?P<left>{_OPERAND_PATTERN})\s*(?P<test><>|<=|>=|<|>|=)\s*(?P<right>{_OPERAND_PATTERN})",
    rf"(?P<left>{_OPERAND_PATTERN})\s+(?P<test>BETWEEN)\s+(?P<right>{_OPERAND_PATTERN}\s+AND\s+{_OPERAND_PATTERN})",
    rf"(?P<left>{_OPERAND_PATTERN})\s+(?P<test>IN)\s*\(\s*(?P<right>{_OPERAND_PATTERN}(?:\s*,\s*{_OPERAND_PATTERN})*)\s*\)",
    rf"(?P<test>begins_with|contains)\s*\(\s*(?P<left>{_NAME})\s*,\s*(?P<right>{_OPERAND_PATTERN})\s*\)",
    rf"(?P<test>attribute_(?:not_)?exists)\s*\(\s*(?P<left>{_NAME})(?P<right>)\s*\)",
)
_CONDITION_OPERATORS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "between": lambda value, low, high: value.between(low, high),
    "begins_with": lambda value, prefix: value.startswith(prefix),
}


@dataclass(frozen=True)
class UpdateAttributeRef:
    """A reference to an attribute in each update's payload."""

    attribute: str


Value = Constant | UpdateAttributeRef


@dataclass(frozen=True)
class Placeholders:
    """Bindings for `#name` and `:value`. A value is a string, a number or, in updates, an `UpdateAttributeRef`."""

    names: Mapping[str, str] = field(default_factory=dict)
    values: Mapping[str, Value] = field(default_factory=dict)

    @classmethod
    def of(cls, definitions: Iterable[str]) -> "Placeholders":
        """Parse definitions such as `#n=Name`, `:five=5`, `:genre="Jazz"` or `:d=@Decrement` (a payload reference)."""
        names, values = {}, {}
        for definition in definitions:
            placeholder, raw_value = _match_or_raise(
                r"([#:]\w+)=(.*)", definition, "definition"
            ).groups()
            if placeholder.startswith("#"):
                names[placeholder] = raw_value
            elif raw_value.startswith("@"):
                values[placeholder] = UpdateAttributeRef(raw_value[1:])
            else:
                values[placeholder] = json.loads(raw_value, parse_float=Decimal)
        return cls(names, values)

    def name(self, token: str) -> str:
        """Resolve a bare identifier or `#name` placeholder to an attribute name."""
        return (
            _resolve_placeholder(self.names, token) if token.startswith("#") else token
        )

    def value(self, token: str) -> Value:
        """Resolve and validate a `:value` placeholder."""
        value = _resolve_placeholder(self.values, token)
        is_number = type(value) in (int, Decimal) and re.fullmatch(
            NUMBER_TEXT, f"{Decimal(value):f}"
        )
        if not is_number and not isinstance(value, str | UpdateAttributeRef):
            raise ValueError(
                f"{token} must be a text, or a number of at most 20 digits and 10 decimals"
            )
        return value


@dataclass(frozen=True)
class UpdateClause:
    """A clause that sets an attribute to the sum of its signed `terms`, or increments it by that sum if `is_delta`.

    A clause without terms removes the attribute.
    """

    attribute: str
    terms: tuple[tuple[str, Value], ...]
    is_delta: bool

    def assignment(self) -> Column:
        """Build the clause's assignment struct, which is null if the payload lacks a referenced attribute."""
        if not self.terms:
            return assignment(
                lit(self.attribute), lit(None).cast("string"), lit(None), lit(False)
            )
        values = [_to_value_struct(value) for _, value in self.terms]
        numbers = [value["number"].cast(OPERAND_TYPE) for value in values]
        signed_numbers = [
            -number if sign == "-" else number
            for (sign, _), number in zip(self.terms, numbers)
        ]
        total = sum(signed_numbers[1:], signed_numbers[0])
        if self.is_delta or len(values) > 1:
            result = build_numeric_assignment(self.attribute, total, lit(self.is_delta))
        else:
            result = assignment(
                lit(self.attribute), values[0]["text"], total, lit(False)
            )
        return when(values[0].isNotNull() & values[-1].isNotNull(), result)


@dataclass(frozen=True)
class KeyCondition:
    """An equality condition on the hash key, with an optional range key predicate."""

    hash_attribute: str
    hash_value: Value
    range_attribute: str | None = None
    test: str | None = None
    bounds: tuple[Value, ...] = ()

    def holds_for(self, range_value: Column) -> Column:
        """Build the range key predicate, which is always true if there is no range condition."""
        bounds = (_to_literal(bound) for bound in self.bounds)
        return (
            _CONDITION_OPERATORS[self.test](range_value, *bounds)
            if self.test
            else lit(True)
        )


def parse_update(expression: str, placeholders: Placeholders) -> list[UpdateClause]:
    """Parse `SET a = :v, #n = #n + :x, c = c - :y, d = :x + :y REMOVE e, #f`; either section may be omitted.

    An attribute can be set, incremented, decremented or removed (a no-op if it is missing). It cannot be computed from
    another attribute or appear in two clauses. Attributes named `set` or `remove` require a placeholder.
    """
    prefix, *sections = re.split(r"(?i)(?<!\S)(SET|REMOVE)\s", expression)
    keywords = [keyword.upper() for keyword in sections[::2]]
    if prefix.strip() or not keywords or len(set(keywords)) < len(keywords):
        raise ValueError(f"malformed update expression: {expression.strip()!r}")
    clauses = []
    for keyword, section in zip(keywords, sections[1::2]):
        if keyword == "SET":
            clauses += [
                _parse_set_clause(part, placeholders) for part in section.split(",")
            ]
        else:
            clauses += [
                UpdateClause(name, (), is_delta=False)
                for name in parse_projection(section, placeholders)
            ]
    names = [clause.attribute for clause in clauses]
    if duplicates := [name for name in names if names.count(name) > 1]:
        raise ValueError(f"two clauses change {duplicates[0]!r}")
    return clauses


def parse_key_condition(expression: str, placeholders: Placeholders) -> KeyCondition:
    """Parse `a = :v`, optionally followed by `AND` and a comparison, `b BETWEEN :x AND :y` or `begins_with(b, :x)`."""
    name, value, range_expr = _match_or_raise(
        rf"({_NAME})\s*=\s*({_VALUE})(?:\s+AND\s+(.+))?", expression, "key condition"
    ).groups()
    hash_condition = placeholders.name(name), placeholders.value(value)
    if range_expr is None:
        return KeyCondition(*hash_condition)
    pattern = next(
        (
            pattern
            for pattern in _RANGE_CONDITION_PATTERNS
            if _fits(pattern, range_expr)
        ),
        _RANGE_CONDITION_PATTERNS[0],
    )
    groups = _match_or_raise(pattern, range_expr, "range condition").groupdict()
    bounds = tuple(
        placeholders.value(groups[bound])
        for bound in ("first", "second")
        if bound in groups
    )
    return KeyCondition(
        *hash_condition,
        placeholders.name(groups["name"]),
        groups["test"].lower(),
        bounds,
    )


def parse_filter(expression: str, placeholders: Placeholders) -> Column:
    """Parse a filter into a boolean column. `AND` takes precedence over `OR`, and `NOT` may prefix any predicate.

    A predicate is a comparison, `a BETWEEN :x AND :y`, `a IN (:x, :y)`, `begins_with(a, :x)`, `contains(a, :x)`,
    `attribute_exists(a)` or `attribute_not_exists(a)`. An attribute may be used in place of any value. For a missing
    attribute or a type mismatch, `<>` is true and all other comparisons are false. The result is never null.
    """
    or_terms, remaining = [lit(True)], expression
    while remaining is not None:
        patterns = [
            rf"(?P<not>NOT\s+)?{pattern}(?:\s+(?P<joiner>AND|OR)\s+(?P<rest>.+))?"
            for pattern in _FILTER_CONDITION_PATTERNS
        ]
        groups = _match_or_raise(
            next(
                (pattern for pattern in patterns if _fits(pattern, remaining)),
                patterns[0],
            ),
            remaining,
            "filter",
        )
        tokens = filter(
            None, [groups["left"], *re.split(r"(?i)\s*,\s*|\s+AND\s+", groups["right"])]
        )
        predicate = _build_filter_predicate(
            groups["test"].lower(),
            *(_parse_filter_operand(token, placeholders) for token in tokens),
        )
        or_terms[-1] &= ~predicate if groups["not"] else predicate
        if (remaining := groups["rest"]) and groups["joiner"].upper() == "OR":
            or_terms.append(lit(True))
    return reduce(operator.or_, or_terms)


def parse_projection(expression: str, placeholders: Placeholders) -> list[str]:
    """Parse a projection such as `#n, Price` into attribute names."""
    return [
        placeholders.name(_match_or_raise(f"({_NAME})", part, "list of attributes")[1])
        for part in expression.split(",")
    ]


def assignment(name: Column, text: Column, number: Column, is_delta: Column) -> Column:
    """Build an assignment struct holding a new value, nulls for a removal, or an increment if `is_delta`."""
    fields = {
        "name": name,
        "text": text,
        "number": number.cast(NUMBER),
        "is_delta": is_delta,
    }
    return struct(*(value.alias(field_name) for field_name, value in fields.items()))


def build_numeric_assignment(name: str, number: Column, is_delta: Column) -> Column:
    """Build the assignment for a computed number. A non-numeric operand yields a null delta, which always fails."""
    return assignment(
        lit(name), lit(None).cast("string"), number, is_delta | number.isNull()
    )


def _parse_set_clause(clause: str, placeholders: Placeholders) -> UpdateClause:
    target, left, sign, right = _match_or_raise(
        _SET_CLAUSE_PATTERN, clause, "clause"
    ).groups()
    attribute = placeholders.name(target)
    operands = [("+", left), (sign, right)][: 2 if sign else 1]
    terms = tuple(
        (sign, placeholders.value(token))
        for sign, token in operands
        if token.startswith(":")
    )
    attribute_refs = [
        (sign, placeholders.name(token))
        for sign, token in operands
        if not token.startswith(":")
    ]
    if not terms or attribute_refs not in ([], [("+", attribute)]):
        raise ValueError(
            f"a clause must set, raise or lower its attribute by a value: {clause.strip()!r}"
        )
    return UpdateClause(attribute, terms, is_delta=bool(attribute_refs))


def _parse_filter_operand(token: str, placeholders: Placeholders) -> Column:
    if not token.startswith(":"):
        return get_attribute(placeholders.name(token))
    if isinstance(value := placeholders.value(token), UpdateAttributeRef):
        raise ValueError(f"{token} is a carried value, which only an update has")
    return _to_value_struct(value)


def _build_filter_predicate(op_name: str, left: Column, *operands: Column) -> Column:
    def compare(op: Callable[[Column, Column], Column], right: Column) -> Column:
        return coalesce(
            op(left["text"], right["text"]),
            op(left["number"], right["number"]),
            lit(False),
        )

    match op_name:
        case "attribute_exists":
            return left.isNotNull()
        case "attribute_not_exists":
            return left.isNull()
        case "begins_with":
            return left["text"].startswith(operands[0]["text"]).eqNullSafe(True)
        case "contains":
            return left["text"].contains(operands[0]["text"]).eqNullSafe(True)
        case "between":
            return compare(operator.ge, operands[0]) & compare(operator.le, operands[1])
        case "in":
            return array_contains(
                array(*(compare(operator.eq, operand) for operand in operands)), True
            )
        case "<>":
            return ~compare(operator.eq, operands[0])
        case _:
            return compare(_CONDITION_OPERATORS[op_name], operands[0])


def _to_literal(value: Constant) -> Column:
    return (
        lit(value)
        if isinstance(value, str)
        else lit(f"{Decimal(value):f}").cast(NUMBER)
    )


def _to_value_struct(value: Value) -> Column:
    if isinstance(value, UpdateAttributeRef):
        return get_attribute(value.attribute)
    text, number = (
        (_to_literal(value), lit(None))
        if isinstance(value, str)
        else (lit(None), _to_literal(value))
    )
    return struct(
        text.cast("string").alias("text"), number.cast(NUMBER).alias("number")
    )


def _resolve_placeholder(bindings: Mapping[str, Value], placeholder: str) -> Value:
    if placeholder not in bindings:
        raise ValueError(f"the placeholder {placeholder} is not defined")
    return bindings[placeholder]


def _fits(pattern: str, text: str) -> re.Match | None:
    return re.fullmatch(pattern, text.strip(), re.ASCII | re.IGNORECASE | re.DOTALL)


def _match_or_raise(pattern: str, text: str, kind: str) -> re.Match:
    if not (match := _fits(pattern, text)):
        raise ValueError(f"malformed {kind}: {text.strip()!r}")
    return match
