"""Extract assignments of literals to names from source code and configuration text.

A single lenient lexer handles shell, Python, JavaScript, Go, Ruby, JSON, YAML, INI and similar
formats, because documents mix them with prose and don't declare their language. Only candidate
assignment lines and their continuation lines are tokenized, each once.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from starforge.llm.long_literals import MultilineLiteralScanner, line_end

# Prefilter: every supported assignment syntax contains one of these patterns.
ASSIGNMENT_HINT = re.compile(r"[=:]|</|\([\"']|#define|ENV ")
_TOKEN = re.compile(
    r"""
      (?P<string>(?<![\w\\]) [bfru]{0,2}
                 (?P<quote>["'`]) (?P<body>(?:\\.|(?!(?P=quote))[^\\])*+) (?P=quote))
    | (?P<element><(?P<tag>[\w.-]+)>(?P<content>[^<>]+)</(?P=tag)>)
    | (?P<comparison>[=!<>]==?|::|://)
    | (?P<assign>:=|=>|<-|[?+]?=|:)
    | (?P<word>\$\{\w+\}|[^\s"'`=:,;()\[\]{}<>&?]+)
    | (?P<mark>\S)
    """,
    re.VERBOSE,
)
_REFERENCE = re.compile(r"(?:\$\{?|\{|%\()(\w+)")
_RECEIVER = re.compile(r"^(?:[$@-]+|self\.|this\.|cls\.)")
# Concatenation and fallback operators that can join the operands of a single value.
_BINARY_OPERATORS = frozenset({"+", ".", "..", "||", "or"})
_DECLARATIONS = frozenset({"const", "let", "local", "var"})
_STRING_ON_NEXT_LINE = re.compile(
    r"""\n[ \t]*+(?P<connective>[+.][ \t]*+)?[bfru]{0,2}["'`]"""
)


class Token(NamedTuple):
    """A lexical token. For strings, the span and text exclude the quotes."""

    kind: str
    start: int
    end: int
    text: str


class Assignment(NamedTuple):
    """A target name, its assigned literals, and the indices of the assignments it references."""

    name: str
    literals: list[Token]
    sources: list[int]


_EMPTY_TOKEN = Token("mark", 0, 0, "")


def parse_assignments(text: str) -> list[Assignment]:
    """Return assignments in source order, resolving each reference to its latest assignment."""
    assignments = []
    latest_by_name = {}
    pending_key = None
    for tokens in _tokenize_lines(text):
        for target, operands in _parse_tuple_assignment(tokens) or _parse_statements(
            tokens
        ):
            literals, sources = [], []
            for operand in operands:
                references = _REFERENCE.findall(operand.text)
                if operand.kind == "word":
                    references.append(_RECEIVER.sub("", operand.text))
                resolved = [
                    latest_by_name[name]
                    for name in references
                    if name in latest_by_name
                ]
                sources += resolved
                if not resolved:
                    literals.append(operand)
            name = _RECEIVER.sub("", target.text)
            lower_name = name.lower()
            if lower_name == "value" and pending_key:  # name: NAME, value: ...
                name = pending_key
            pending_key = (
                operands[0].text if operands and lower_name in ("key", "name") else None
            )
            latest_by_name[name] = len(assignments)
            assignments.append(Assignment(name, literals, sources))
    return assignments


def _tokenize_lines(text: str) -> Iterator[list[Token]]:
    """Yield the tokens of each candidate assignment line, including its continuation lines."""
    scanner, end = MultilineLiteralScanner(text), 0
    while hint := ASSIGNMENT_HINT.search(text, end):
        tokens = []
        depth = 0
        end = text.rfind("\n", 0, hint.start())
        while not tokens or _line_continues(
            tokens[-1], depth, _STRING_ON_NEXT_LINE.match(text, end)
        ):
            if tokens and tokens[-1].text == "\\":
                tokens.pop()
            start, end = end + 1, line_end(text, end + 1)
            for match in _TOKEN.finditer(text, start, end):
                tokens += _tokens_from_match(match)
                depth += (match[0] == "(") - (match[0] == ")")
                if match.lastgroup == "assign" and (
                    span := scanner.at(match.end(), start)
                ):
                    tokens += [Token("string", *span, text[slice(*span)]), _EMPTY_TOKEN]
        yield tokens


def _line_continues(
    last: Token, paren_depth: int, next_string: re.Match | None
) -> bool:
    """Return whether a line ending in the token `last` continues on the next line."""
    if not next_string:
        return False
    if last.kind == "string":
        return paren_depth > 0 or bool(next_string["connective"])
    return (
        last.kind == "assign"
        or last.text in _BINARY_OPERATORS
        or last.text in ("(", "\\")
    )


def _tokens_from_match(match: re.Match) -> list[Token]:
    def to_token(kind: str, group: str | int) -> Token:
        return Token(kind, *match.span(group), match[group])

    if match.lastgroup == "element":
        return [
            to_token("word", "tag"),
            Token("assign", 0, 0, "="),
            to_token("string", "content"),
        ]
    return [to_token(match.lastgroup, "body" if match.lastgroup == "string" else 0)]


def _parse_tuple_assignment(line: list[Token]) -> list[tuple[Token, list[Token]]]:
    """Parse `a, b = x, y` into (target, operands) pairs; return an empty list for other lines."""
    assign_indices = [i for i, token in enumerate(line) if token.kind == "assign"]
    if len(assign_indices) != 1 or line[assign_indices[0]].text not in ("=", ":="):
        return []
    names = line[line[0].text in _DECLARATIONS : assign_indices[0]]
    values = line[assign_indices[0] + 1 :][: len(names)]
    if len(values) != len(names) or not (_is_list(names) and _is_list(values)):
        return []
    return [(name, [value]) for name, value in zip(names[::2], values[::2])]


def _is_list(tokens: list[Token]) -> bool:
    items, commas = tokens[::2], tokens[1::2]
    return (
        len(items) == len(commas) + 1 > 1
        and all(item.kind in ("word", "string") for item in items)
        and all(comma.text == "," for comma in commas)
    )


def _parse_statements(line: list[Token]) -> Iterator[tuple[Token, list[Token]]]:
    """Yield the target and operands of each assignment in a line."""
    tokens = [_EMPTY_TOKEN] * 4 + line + [_EMPTY_TOKEN] * 4
    for pos in range(4, len(tokens) - 4):
        token = tokens[pos]
        prev = tokens[pos - 1]
        target = _EMPTY_TOKEN
        if token.kind == "assign":
            if prev.text == "]" and tokens[pos - 2].text == "[":  # char name[] = ...
                target = tokens[pos - 3]
            elif (
                prev.text == "]" and tokens[pos - 2].text.isdigit()
            ):  # char name[32] = ...
                target = tokens[pos - 4]
            elif prev.text == "]":  # settings["name"] = ...
                target = tokens[pos - 2]
            elif token.text == "=" and tokens[pos - 2].text == ":":  # name: Type = ...
                yield tokens[pos - 3], _parse_operands(tokens, pos + 1)
                target = prev
            elif tokens[pos - 3].text in _DECLARATIONS:  # var name Type = ...
                yield tokens[pos - 2], _parse_operands(tokens, pos + 1)
                target = prev
            else:
                target = prev
        elif (
            token.text == "," and prev.kind == "string" and tokens[pos - 2].text == "("
        ):
            target = prev  # put("name", ...)
        elif token.text == "(" and prev.text.rpartition(".")[2].startswith("set"):
            target = prev  # setName(...)
        elif prev.text in ("#define", "ENV"):
            target = token
        if target.kind in ("word", "string"):
            yield target, _parse_operands(tokens, pos + 1)


def _parse_operands(tokens: list[Token], pos: int) -> list[Token]:
    """Return the strings and bare words of the value at `pos`, excluding calls and keys."""
    operands = []
    pos += tokens[pos].text == "("
    while tokens[pos].kind in ("word", "string"):
        operand, next_token = tokens[pos], tokens[pos + 1]
        is_call_or_subscript = next_token.start == operand.end and next_token.text in (
            "(",
            "[",
        )
        is_nested_key = operand.kind == "string" and next_token.text == ":"
        if (operand.kind == "word" and is_call_or_subscript) or (
            is_nested_key and not operands
        ):
            break
        operands.append(operand)
        if next_token.kind == "word" and next_token.text in _BINARY_OPERATORS:
            pos += 2
        elif operand.kind == next_token.kind == "string":
            pos += 1
        else:
            break
    return operands
