"""A chat template whose output can be parsed back losslessly."""

import re
from collections.abc import Sequence

Turn = tuple[str, str]

_ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_UNESCAPES = {escape: character for character, escape in _ESCAPES.items()}
_ESCAPE_TABLE = str.maketrans(_ESCAPES)
_ESCAPED = re.compile(r"\\[\\lg]")
_TURN = re.compile(r"<turn ([^<>]*)>\n([^<>]*)</turn>\n")


def escape(text: str) -> str:
    """Escape backslashes and angle brackets so that the text cannot open or close a turn."""
    return (
        text.translate(_ESCAPE_TABLE)
        if any(character in text for character in _ESCAPES)
        else text
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda match: _UNESCAPES[match[0]], text)


def tagged_template(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<turn role>``, a newline, its text, ``</turn>`` and a newline."""
    return "".join(
        f"<turn {escape(role)}>\n{escape(text)}</turn>\n" for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of ``tagged_template`` back into turns."""
    turns = [
        (unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]
    if tagged_template(turns) != formatted:
        raise ValueError("The text is no output of the tagged template.")
    return turns
