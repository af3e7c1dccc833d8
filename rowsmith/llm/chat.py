"""Chat transcripts from any template, with the place of each turn's text.

The template is a black box, a function from turns to one string. Successive
prefixes of a conversation are rendered and consecutive outputs compared: what
the later one adds is the new turn. A template whose output for earlier turns
changes when a turn is added rewrites history; its turns are marked. Rendering a
turn with two one-letter texts shows where its own text begins and ends.

Prefixes start again every ``WINDOW_TURNS`` turns from about the latest half of
them, which bounds the work per turn. Whether a template looks further back shows
when the whole conversation is rendered at doubling lengths and at its end: if the
joined turns differ, or the template refuses to start midway, the turns since the
last such length and all later ones are rendered with their whole history. That
costs a rendering of the conversation per turn, for such templates only.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WINDOW_TURNS = 64

#: (role, text) of one turn.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_OPEN, _CLOSE = "### ", "</turn>\n"
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _escape(text: str) -> str:
    """``text`` without ``###`` or ``</turn>``, restored by :func:`unescape`."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</", "<\\/")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """``### role: text</turn>`` per turn; such marks inside texts are escaped."""
    return "".join(f"{_OPEN}{_escape(role).replace(':', chr(92) + ':')}: {_escape(text)}{_CLOSE}" for role, text in turns)


def read_turn(rendered: str) -> Turn:
    """Role and text of one turn of :func:`marked_turns`."""
    found = _TURN.fullmatch(rendered)
    if found is None:
        raise ValueError("not a rendered turn")
    return unescape(found[1]), unescape(found[2])


def _common_prefix(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class IncrementalRenderer:
    """Renders a conversation turn by turn from its latest turns, or from all of
    them if ``window_turns`` is None."""

    def __init__(self, template: Template, window_turns: int | None = WINDOW_TURNS, turns: Sequence[Turn] = ()):
        self.template, self.window_turns = template, window_turns
        self.turns: list[Turn] = list(turns)
        self.output = template(self.turns) if turns else ""
        self.opening: list[str] = []
        #: characters of earlier output that the latest turn replaced
        self.dropped = 0

    def _restart(self) -> None:
        """Keeps the latest half, from a turn of the role that opened the conversation if one is near."""
        half = len(self.turns) - self.window_turns // 2
        near = range(half, half - self.window_turns // 4, -1)
        self.turns = self.turns[next((i for role in self.opening for i in near if self.turns[i][0] == role), half):]
        self.output = self.template(self.turns)

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """``(rendered, text_start, text_end, rewrites)``: what the turn adds, where
        its text lies in that, and whether earlier output changed."""
        if len(self.opening) < 2:
            self.opening.append(role)
        if self.window_turns is not None and len(self.turns) >= self.window_turns:
            self._restart()
        whole = self.template([*self.turns, (role, text)])
        kept = len(self.output) if whole.startswith(self.output) else _common_prefix(self.output, whole)
        probes = [self.template([*self.turns, (role, letter)]) for letter in "ab"]
        start = _common_prefix(*probes)
        end = len(whole) - (len(probes[0]) - start - 1)
        self.dropped = len(self.output) - kept
        self.turns.append((role, text))
        self.output = whole
        return whole[kept:], max(start - kept, 0), max(end - kept, 0), self.dropped > 0


def _replace_end(parts: list[str], dropped: int, added: str) -> None:
    while dropped and parts:
        last = parts.pop()
        if len(last) > dropped:
            parts.append(last[:-dropped])
        dropped -= min(dropped, len(last))
    parts.append(added)


def render_turns(template: Template, turns: Iterable[Turn], window_turns: int = WINDOW_TURNS) -> Iterator[tuple[str, int, int, bool]]:
    """For each turn of one conversation what :meth:`IncrementalRenderer.add` returns,
    as the template writes it after all earlier turns.

    The conversation is held in memory, as its template needs it whole, except for
    :func:`marked_turns`, which writes each turn by itself."""
    renderer, turns = IncrementalRenderer(template, window_turns), iter(turns)
    if template is marked_turns:
        yield from (renderer.add(*turn) for turn in turns)
        return
    seen: list[Turn] = []
    output: list[str] = []
    while part := list(islice(turns, max(len(seen), window_turns))):
        found = []
        try:
            for turn in part:
                found.append(renderer.add(*turn))
                _replace_end(output, renderer.dropped, found[-1][0])
            same = "".join(output) == template(seen + part)
        except Exception:  # the template may refuse turns without their history; a real fault shows again below
            same = False
        if not same:
            renderer = IncrementalRenderer(template, None, seen)
            yield from (renderer.add(*turn) for turn in chain(part, turns))
            return
        yield from found
        seen += part


_BATCH_ROWS = 10_000
_ARROW_FIELDS = [
    ("turn_no", pa.int64()), ("role", pa.string()), ("rendered", pa.string()), ("text_start", pa.int64()),
    ("text_end", pa.int64()), ("in_loss", pa.bool_()), ("rewrites", pa.bool_()),
]
_FIELDS = "turn_no long, role string, rendered string, text_start long, text_end long, in_loss boolean, rewrites boolean"


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, loss_roles: Sequence[str] = ("assistant",),
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    window_turns: int = WINDOW_TURNS,
) -> DataFrame:
    """One row per turn: ``(<conv_col>, turn_no, role, rendered, text_start,
    text_end, in_loss, rewrites)``.

    A conversation's ``rendered`` strings, joined in the order of ``turn_no`` (from
    0), are its transcript; ``rendered[text_start:text_end]`` is the turn's text as
    the template writes it, under the loss mask if ``in_loss``. Turns go by
    ``turn_col``, equal ones by role and text, null first; a null role or text
    counts as empty, and rows without a conversation form one. A conversation's
    rows come together and in order. Other columns of ``turns`` are left out."""
    names = ["conv", "role", "text"]
    conv_type = turns.schema[conv_col].dataType
    schema = pa.schema([("conv", to_arrow_type(conv_type)), *_ARROW_FIELDS])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in names)))

        def rows() -> Iterator[tuple]:
            for conv, members in groupby(given, key=lambda row: row[0]):
                members = ((role, text) for _, role, text in members)
                roles: deque[str] = deque()

                def noted() -> Iterator[Turn]:
                    for role, text in members:
                        roles.append(role)
                        yield role, text

                for number, found in enumerate(render_turns(template, noted(), window_turns)):
                    role = roles.popleft()
                    yield (conv, number, role, *found[:3], role in loss_roles, found[3])

        found = rows()
        while part := list(islice(found, _BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    in_order = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    rendered = in_order.select(*names).mapInArrow(render, f"conv {conv_type.simpleString()}, {_FIELDS}")
    return rendered.withColumnRenamed("conv", conv_col)
