"""Binding of check templates.

A check template is Spark SQL holding ``{name}`` placeholders.  A rule fills
them in a fixed order: ``{table_name}`` first, then ``{column_name}`` from the
rule's target column, then every key of the rule's JSON ``check_params`` in
key order.  Replacement is plain text substitution: nothing is escaped, so a
target column may be an expression and templates supply their own quotes.

These helpers work on one rule at a time.  They run inside Spark tasks (see
``dqsieve.operators.rules``) over the rule table, which is a small control
table, and once more on the driver for the resolved rules of a run.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

# A placeholder is a brace pair around an identifier.  Regex quantifiers such
# as {5} or {6,16} do not start with a letter, and Unicode classes such as
# \p{L} or \P{Lu} are excluded by the look-behind.
PLACEHOLDER_PATTERN = r"(?<!\\[pP])\{([A-Za-z_][A-Za-z0-9_]*)\}"
_PLACEHOLDER = re.compile(PLACEHOLDER_PATTERN)

# Keys bound from the rule itself; a parameter of the same name is ignored.
RESERVED_KEYS = ("table_name", "column_name")


class BindError(ValueError):
    """A rule cannot be bound: bad parameters or a placeholder left over."""

    def __init__(self, problem: str, detail: str):
        super().__init__(f"{problem}: {detail}")
        self.problem = problem
        self.detail = detail


@dataclass(frozen=True)
class BoundText:
    text: str | None
    problem: str | None = None
    detail: str | None = None


def placeholders(template: str | None) -> list[str]:
    """Distinct placeholder names of a template, in order of first use."""
    if template is None:
        return []
    seen: dict[str, None] = {}
    for name in _PLACEHOLDER.findall(template):
        seen.setdefault(name, None)
    return list(seen)


def _quote_item(value) -> str:
    text = _render_scalar(value)
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _render_scalar(value) -> str:
    if value is None:
        return "NULL"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, (dict, list)):
        return _to_json(value)
    return str(value)


def _to_json(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(_to_json(str(k)) + ":" + _to_json(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_to_json(v) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def render_value(value) -> str:
    """Text that replaces a placeholder for one JSON parameter value.

    Strings go in raw, numbers as written in the JSON text, booleans as
    ``true``/``false``, JSON null as ``NULL``, a list as its items each
    single-quoted and joined by ``', '``, and a nested object as its JSON text.
    """
    if isinstance(value, list):
        return ", ".join(_quote_item(v) for v in value)
    return _render_scalar(value)


class _Number(str):
    """A JSON number kept as the text it was written with."""


def parse_params(params: str | None) -> list[tuple[str, object]] | None:
    """Parse ``check_params`` into ordered (key, value) pairs.

    NULL or empty text means no parameters and gives ``None``.  Other text
    that is not a JSON object, blanks included, raises ``BindError('bad_params', ...)``.  When a
    key repeats, the last value wins and the key keeps its first position.
    """
    if params is None or params == "":
        return None

    def pairs_hook(pairs):
        merged: dict[str, object] = {}
        for key, value in pairs:
            merged[key] = value
        return merged

    try:
        parsed = json.loads(
            params,
            object_pairs_hook=pairs_hook,
            parse_int=_Number,
            parse_float=_Number,
        )
    except ValueError as exc:
        raise BindError("bad_params", f"check_params is not valid JSON: {params!r}") from exc
    if not isinstance(parsed, dict):
        raise BindError("bad_params", f"check_params is not a JSON object: {params!r}")
    return list(parsed.items())


def rendered_params(params: str | None) -> list[tuple[str, str]]:
    """(key, bound text) pairs of a rule's parameters, in key order."""
    parsed = parse_params(params)
    if not parsed:
        return []
    return [(key, render_value(value)) for key, value in parsed]


def _strip_semicolon(text: str) -> str:
    text = text.rstrip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def bind(template: str, table_name: str | None, column_name: str | None,
         params: str | None) -> str:
    """Fill a template for one rule, raising ``BindError`` when it cannot run."""
    text = template
    if table_name is not None:
        text = text.replace("{table_name}", table_name)
    if column_name is not None:
        text = text.replace("{column_name}", column_name)
    for key, value in rendered_params(params):
        if key in RESERVED_KEYS:
            continue
        text = text.replace("{" + key + "}", value)
    left = placeholders(text)
    if left:
        raise BindError("unbound_placeholder", ", ".join(left))
    return _strip_semicolon(text)


def try_bind(template: str | None, table_name: str | None, column_name: str | None,
             params: str | None) -> BoundText:
    """``bind`` that reports its error instead of raising it."""
    if template is None:
        return BoundText(None)
    try:
        return BoundText(bind(template, table_name, column_name, params))
    except BindError as err:
        return BoundText(None, err.problem, err.detail)


def params_or_none(params: str | None) -> list[tuple[str, str]] | None:
    """``rendered_params`` for a column: ``None`` when the params are invalid."""
    try:
        return rendered_params(params)
    except BindError:
        return None


def bind_row(template: str | None, table_name: str | None, column_name: str | None,
             params: str | None) -> tuple[str | None, str | None, str | None]:
    """``try_bind`` for a column: (bound text, problem, detail)."""
    bound = try_bind(template, table_name, column_name, params)
    return (bound.text, bound.problem, bound.detail)
