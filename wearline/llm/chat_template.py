"""Render and parse a lossless chat template that is safe from delimiter injection.

Each turn is rendered as `<turn>role<text>message</turn>` followed by a newline. Within roles and messages, backslashes
are doubled and the three delimiters are escaped with a backslash after the `<`, so content never parses as a delimiter.
"""

import re
from collections.abc import Collection, Iterable, Iterator

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_ESCAPE_PATTERN = re.compile(r"\\|<(?=turn>|text>|/turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}\n", re.DOTALL)

Message = tuple[str, str]


def escape(text: str) -> str:
    """Escape backslashes and template delimiters."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_transcript(
    messages: Iterable[Message], loss_roles: Collection[str]
) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, text) messages, returning the transcript and the code point spans of text from `loss_roles`."""
    turns, loss_spans, offset = [], [], 0
    for role, text in messages:
        header = f"{TURN}{escape(role)}{TEXT}"
        body = escape(text)
        if role in loss_roles:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(f"{header}{body}{END}\n")
        offset += len(turns[-1])
    return "".join(turns), loss_spans


def parse_transcript(transcript: str) -> Iterator[Message]:
    """Parse a transcript into (role, text) messages."""
    offset = 0
    while offset < len(transcript):
        if not (turn_match := _TURN_PATTERN.match(transcript, offset)):
            raise ValueError(f"No turn starts at character {offset} of the transcript")
        yield unescape(turn_match[1]), unescape(turn_match[2])
        offset = turn_match.end()
