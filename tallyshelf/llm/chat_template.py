"""Chat templates that delimit turns and escape messages to prevent control string injection."""

import re
from collections.abc import Iterable, Mapping
from itertools import permutations

_ESCAPE = "\\"


class ChatTemplate:
    """The control strings that begin a conversation and delimit each role's turns.

    ``other`` holds the fallback delimiters around the name and text of a role not in ``marks``.

    A control string inside a text is escaped with a backslash after its first character, and an
    already escaped one gets another backslash. All other text, including backslashes, is unchanged.
    """

    def __init__(
        self,
        begin: str,
        marks: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self.controls = sorted(
            {begin, *other, *(mark for pair in marks.values() for mark in pair)}
        )
        self._begin = begin
        self._marks = dict(marks)
        self._other = other
        self._roles = {opener: role for role, (opener, _) in marks.items()}
        _validate_control_strings(
            self.controls, [begin, other[0], *(pair[0] for pair in marks.values())]
        )

        suffixes: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        lookaheads = {
            char: rf"(?=\\*+(?:{'|'.join(patterns)}))"
            for char, patterns in suffixes.items()
        }
        self._to_break = re.compile(
            "|".join(char + pattern for char, pattern in lookaheads.items())
        )
        self._broken = re.compile(
            "|".join(rf"{char}\\{pattern}" for char, pattern in lookaheads.items())
        )
        self._control = re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    def escape(self, text: str) -> str:
        return self._to_break.sub(lambda match: match[0] + _ESCAPE, text)

    def unescape(self, text: str) -> str:
        return self._broken.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Iterable[tuple[str, str]], include_begin: bool = True
    ) -> tuple[str, list[tuple[str, int, int]]]:
        """Render (role, message) pairs, returning the text and each message's role and span."""
        parts = [self._begin] if include_begin else []
        spans, end = [], len(self._begin) * include_begin
        for role, message in turns:
            if role in self._marks:
                opener, closer = self._marks[role]
            else:
                opener = self._other[0] + self.escape(role) + self._other[1]
                closer = self._other[2]
            message = self.escape(message)
            start = end + len(opener)
            parts += opener, message, closer
            spans.append((role, start, start + len(message)))
            end = start + len(message) + len(closer)
        return "".join(parts), spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse rendered text into (role, message) pairs, raising ``ValueError`` if malformed."""
        extra_text, *parts = self._control.split(text.removeprefix(self._begin))
        turns, sections = [], zip(parts[::2], parts[1::2])

        def read_text_after(expected: str) -> str:
            delimiter, content = next(sections, (None, ""))
            if delimiter != expected:
                raise ValueError(f"Turn {len(turns)} lacks its {expected}")
            return content

        for opener, message in sections:
            if extra_text or (opener not in self._roles and opener != self._other[0]):
                raise ValueError(f"Turn {len(turns)} does not begin with a role's mark")
            if opener in self._roles:
                role = self._roles[opener]
            else:
                role = self.unescape(message)
                message = read_text_after(self._other[1])
            extra_text = read_text_after(self._marks.get(role, self._other)[-1])
            turns.append((role, self.unescape(message)))
        if extra_text:
            raise ValueError("Some text lies outside all turns")
        return turns


def _validate_control_strings(controls: list[str], openers: list[str]) -> None:
    """Check that control strings can be escaped and cannot overlap, and that openers are unique.

    An overlap would let a control string form across a message boundary.
    """
    if min(map(len, controls)) < 2 or _ESCAPE in "".join(controls):
        raise ValueError(
            "A control string needs two characters, and none may be a backslash."
        )
    first_chars = {control[0] for control in controls}
    suffix_chars = "".join(control[1:] for control in controls)
    if first_chars & set(suffix_chars) or any(
        a.startswith(b) for a, b in permutations(controls, 2)
    ):
        raise ValueError("The control strings could overlap each other.")
    if len(set(openers)) < len(openers):
        raise ValueError("Each role needs an opening mark of its own.")


INSTRUCT = ChatTemplate(
    begin="<s>",
    marks={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
