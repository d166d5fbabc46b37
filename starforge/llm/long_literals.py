"""Scanning for multiline literals, the usual format for embedded keys and certificates.

Supports triple-quoted and backtick strings, heredocs and YAML block scalars.
"""

import bisect
import re
from collections import defaultdict
from functools import cached_property

_OPENING = re.compile(
    r"""
    [ \t]*+ (?: [bfru]{0,2} (?P<fence>"{3} | '{3} | `(?=[^`\n]*+\n))
              | (?:\$\(cat[ \t]*+)? <<[<~-]? [ \t]*+ ["']? (?P<tag>\w++) ["']? [ \t\r]*+ \n
              | [|>] [+-]? [ \t\r]*+ \n )
    """,
    re.VERBOSE,
)
_CLOSING_TAG = re.compile(r"^[ \t]*+(\w++)[;)]?\r?$", re.MULTILINE)
_INDENT = re.compile(r"[ \t\r]*+")
_KEY_INDENT = re.compile(r"(?:[ \t]|- )*+")


def line_end(text: str, pos: int) -> int:
    """Return the end offset of the line containing `pos`."""
    end = text.find("\n", pos)
    return len(text) if end < 0 else end


class MultilineLiteralScanner:
    """Finds the multiline literals in a text in linear time. Must be queried from left to right.

    Literals don't nest: an opening delimiter inside a literal is treated as content.
    """

    def __init__(self, text: str):
        self._text, self._taken = text, 0

    def at(self, pos: int, line_start: int) -> tuple[int, int] | None:
        """Return the whitespace-trimmed content span of a terminated literal at `pos`, or None."""
        opening = _OPENING.match(self._text, pos) if pos >= self._taken else None
        if not opening:
            return None
        start = opening.end()
        if opening["fence"]:
            end = self._text.find(opening["fence"], start)
        elif opening["tag"]:
            end = self._closing_line(opening["tag"], start)
        else:
            end = self._end_of_indented(start, line_start)
        if end <= start:
            return None
        self._taken, content = end, self._text[start:end].lstrip()
        start = end - len(content)
        return start, start + len(content.rstrip())

    def _closing_line(self, tag: str, start: int) -> int:
        offsets = self._tag_lines.get(tag, [])
        next_index = bisect.bisect_left(offsets, start)
        return offsets[next_index] if next_index < len(offsets) else -1

    @cached_property
    def _tag_lines(self) -> dict[str, list[int]]:
        """Offsets of single-word lines, indexed by word so unterminated heredocs need no rescan."""
        offsets_by_tag = defaultdict(list)
        for match in _CLOSING_TAG.finditer(self._text):
            offsets_by_tag[match[1]].append(match.start())
        return offsets_by_tag

    def _end_of_indented(self, pos: int, key_line_start: int) -> int:
        """Return the end of the lines from `pos` that are blank or indented deeper than the key."""
        text = self._text
        key_indent = _KEY_INDENT.match(text, key_line_start).end() - key_line_start
        while pos < len(text):
            content_start = _INDENT.match(text, pos).end()
            end = line_end(text, pos)
            if content_start < end and content_start - pos <= key_indent:
                return pos
            pos = end + 1
        return len(text)
