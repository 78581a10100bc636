"""Extract literals and the names they are assigned to from source code and configuration.

One lexer covers the syntax that programming languages, shells, JSON, YAML, TOML, INI and XML have
in common, so it needs no file type and also works on code quoted in prose. Constants are tracked
through aliases, concatenation and interpolation. Runtime is linear in the length of the text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_LOOKBACK_CHARS = 120
_NAME = r"[A-Za-z_][\w.-]*+"

_OPERATOR = re.compile(r"[=:>](?:(?<=[!<=]=)=*+|(?<=:)[:=/]|(?<=>)=|(?<==)(?:>|=++))?")
_ASSIGNMENT_OPERATORS = frozenset(["=", ":", ":=", "=>"])
_TARGET = re.compile(
    rf"""(?<![\w.])(?P<name>{_NAME})(?P<quote>["']?)\]?
    (?P<type>[ \t]*+:[ \t]*+&?(?:[Ss]tr|[Ss]tring|bytes|Final(?:\[\w+\])?)|[ ]string|\[\d*\])?
    [ \t]*+(?P<append>\+?)\Z""",
    re.ASCII | re.VERBOSE,
)
_OPENING_TAG = re.compile(rf"<(?:\w+:)?(?P<name>{_NAME})\Z", re.ASCII)
_ELEMENT_TEXT = re.compile(r"\s*+(?P<body>[^<>\s]++)\s*+</")
_TERM = re.compile(
    r"""[ \t]*+(?:[(\\]\s*+)?(?:
      (?P<prefix>[rRbBfFuU@]{0,2})(?P<quote>\"\"\"|'''|["'`])
      (?P<body>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;:=<>(){}\[\]&])++(?:==?(?![^\s"',;]))?)(?P<call>[(\[{]|://)?
    )""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"""\s*+(?:\+|\.(?=\s)|\|\|)\s*+|[ \t]++(?=["'])""")
_STATEMENT_END = re.compile(r"[ \t]*+(?:[#;\r\n]|\Z)")
_VARIABLE = re.compile(r"[$#]?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")
_RECEIVER = re.compile(r"\A(?:self|this|cls)\.")


@dataclass
class Assignment:
    """An assignment's target name, the spans of its literals and the constants it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    unquoted: bool = False


def find_assignments(text: str) -> list[Assignment]:
    """Return the assignments in text order. ``sources`` holds indices of earlier assignments."""
    assignments: list[Assignment] = []
    constants: dict[str, int] = {}
    for target, operator, start in _iter_targets(text):
        name = _RECEIVER.sub("", target["name"])
        assignment = Assignment(_entry_name(text, name, assignments))
        if operator == ">":
            if element := _ELEMENT_TEXT.match(text, start):
                assignment.literals.append(element.span("body"))
        else:
            if target["append"] and name in constants:
                assignment.sources.append(constants[name])
            for term in _iter_terms(text, start):
                _add_term(
                    assignment,
                    term,
                    constants,
                    _is_config_value(target, operator, term),
                )
        constants[name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _iter_targets(text: str) -> Iterator[tuple[re.Match, str, int]]:
    for op_match in _OPERATOR.finditer(text):
        if op_match[0] in _ASSIGNMENT_OPERATORS or op_match[0] == ">":
            search_start = max(op_match.start() - _LOOKBACK_CHARS, 0)
            search_start = max(
                search_start, text.rfind("\n", search_start, op_match.start())
            )
            pattern = _OPENING_TAG if op_match[0] == ">" else _TARGET
            if target := pattern.search(text, search_start, op_match.start()):
                yield target, op_match[0], op_match.end()


def _iter_terms(text: str, position: int) -> Iterator[re.Match]:
    while (term := _TERM.match(text, position)) and not term["call"]:
        yield term
        if not (concat_match := _CONCATENATION.match(text, term.end())):
            return
        position = concat_match.end()


def _add_term(
    assignment: Assignment,
    term: re.Match,
    constants: dict[str, int],
    is_config_value: bool,
) -> None:
    group = "bare" if term["body"] is None else "body"
    if group == "bare" and (alias := _RECEIVER.sub("", term[group])) in constants:
        assignment.sources.append(constants[alias])
        return
    start, end = term.span(group)
    spans = []
    for variable in _VARIABLE.finditer(term.string, start, end):
        if (name := variable[1] or variable[2]) in constants:
            assignment.sources.append(constants[name])
            spans.append((start, variable.start()))
            start = variable.end()
    if group == "body" or is_config_value:
        assignment.literals += (
            span for span in [*spans, (start, end)] if span[0] < span[1]
        )
        assignment.unquoted |= group == "bare"


def _is_config_value(target: re.Match, operator: str, term: re.Match) -> bool:
    """Return whether an unquoted value looks like a config setting rather than prose."""
    text = term.string
    if operator == "=" and target.end("name") + 1 == term.start("bare"):
        return True
    prefix = text[max(target.start() - _LOOKBACK_CHARS, 0) : target.start()].rpartition(
        "\n"
    )[2]
    starts_line = prefix.strip() in ("", "-", "$", "export", "set", "ENV")
    return starts_line and _STATEMENT_END.match(text, term.end()) is not None


def _entry_name(text: str, name: str, previous: list[Assignment]) -> str:
    """Resolve an entry's name. A ``value`` takes it from the preceding ``name`` or ``key``."""
    if (
        name.lower() == "value"
        and previous
        and previous[-1].name.lower() in ("name", "key")
    ):
        for start, end in previous[-1].literals:
            return text[start:end]
    return name
