"""Chat templates defined as small grammars, with a renderer that validates its output by round-trip parsing.

    conversation = begin, { turn }
    turn         = role opening, text, role closing
                 | named opening, role, separator, text, named closing

Within a role or text, ``&#N;`` encodes the character with code point N, provided that character is an ampersand or
the first character of a control string. Escaping removes the literal control string from the output, so a tokenizer
cannot mistake it for a special token.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import permutations
from typing import NamedTuple

from obslake.sources.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class Turn(NamedTuple):
    """A parsed turn, with the code point offsets of its escaped text in the rendered conversation."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renderer and parser for a chat format defined by its control strings."""

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        named: tuple[str, str, str],
    ):
        """``roles`` maps roles to dedicated opening and closing markers. Any other role is written by name, using the
        opening, separator and closing in ``named``. Raises ``ValueError`` if the grammar would be ambiguous.
        """
        self.begin = begin
        self._roles = dict(roles)
        self._named = named
        self._openings = {opening: role for role, (opening, _) in roles.items()}
        controls = sorted(
            {
                *named,
                *(marker for pair in roles.values() for marker in pair),
                *filter(None, [begin]),
            }
        )
        has_nested = any(inner in outer for inner, outer in permutations(controls, 2))
        if has_nested or len({named[0], *self._openings}) <= len(roles):
            raise ValueError(
                "openings must differ, and no control string may contain another"
            )
        if any(control[:1] in "&#;0123456789" for control in controls):
            raise ValueError(
                "a control string must not be empty or start with a character that escapes use"
            )

        special_chars = sorted({"&", *(control[0] for control in controls)})
        self._control = re.compile("|".join(map(re.escape, controls)))
        self._escape = re.compile(
            f"&#({'|'.join(str(ord(char)) for char in special_chars)});"
        )
        # Escaping levels, least aggressive first: nothing, sequences that would be misparsed, all special characters.
        self._levels = [
            re.compile(r"\A(?!)"),
            re.compile(
                f"(?={self._control.pattern}|{self._escape.pattern}).", re.DOTALL
            ),
            re.compile("|".join(map(re.escape, special_chars))),
        ]

    def render_turn(self, role: str, text: str) -> str:
        """Render a turn with the lowest escaping level that round-trips to the same role and text."""
        for pattern in self._levels:
            name, body = (
                pattern.sub(lambda match: f"&#{ord(match[0])};", part)
                for part in (role, text)
            )
            opening, closing = self._roles.get(role) or (
                self._named[0] + name + self._named[1],
                self._named[2],
            )
            if self.reads_as(self.begin + opening + body + closing, [(role, text)]):
                return opening + body + closing
        raise ValueError(f"the template cannot express a turn of the role {role!r}")

    def reads_as(self, rendered: str, turns: list[tuple[str, str]]) -> bool:
        """Return whether ``rendered`` is well formed and parses to exactly the given ``(role, text)`` pairs."""
        try:
            return [(turn.role, turn.text) for turn in self.parse(rendered)] == turns
        except ValueError:
            return False

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Parse a conversation into turns in one pass, without backtracking. Raises ``ValueError`` if malformed."""
        if not rendered.startswith(self.begin):
            raise ValueError(f"expected {self.begin!r} at 0")
        position = len(self.begin)
        while position < len(rendered):
            opening = self._control.match(rendered, position)
            if opening and opening[0] in self._openings:
                role = self._openings[opening[0]]
                start = opening.end()
                closing = self._roles[role][1]
            elif opening and opening[0] == self._named[0]:
                separator = self._expect(self._named[1], rendered, opening.end())
                role = self.unescape(rendered[opening.end() : separator.start()])
                start, closing = separator.end(), self._named[2]
            else:
                raise ValueError(f"expected a turn at {position}")
            end, position = self._expect(closing, rendered, start).span()
            yield Turn(role, self.unescape(rendered[start:end]), start, end)

    def unescape(self, escaped: str) -> str:
        """Decode the escape sequences in a role or text."""
        return self._escape.sub(lambda match: chr(int(match[1])), escaped)

    def _expect(self, control: str, rendered: str, position: int) -> re.Match:
        match = self._control.search(rendered, position)
        if not match or match[0] != control:
            raise ValueError(f"expected {control!r} after {position}")
        return match


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named=("[ROLE]", "[TEXT]", "[/TEXT]"),
)
CHATML = ChatTemplate(
    begin="", roles={}, named=("<|im_start|>", "<|im_sep|>", "<|im_end|>")
)
