"""Speaker roles of chat transcripts, and their canonical rendering.

A transcript is a sequence of turns. Some name their speaker, in a field or in a marker at the
start of a line, in many spellings; others don't. A hidden Markov model has the roles as states.
It weighs markers, what the lines look like and who usually follows whom; the Viterbi path gives
all roles of a conversation together.

Conversations may be of any length. Turns are dealt out in order, so a long conversation lies in
several parts. Each part sums up its stretch as the best score from every role before it to
every role at its end. These small tables are chained to fix the roles at the borders; then the
parts are decoded on their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.storage import stored

ROLES = ("system", "user", "assistant", "tool")
# Spellings of speakers in transcripts, by role.
SPEAKERS = {
    "system": "system instruction instructions developer",
    "user": "user human customer client prompter question q",
    "assistant": "assistant ai bot chatbot gpt model agent answer a",
    "tool": "tool function observation ipython",
}
USER, ASSISTANT = ROLES.index("user"), ROLES.index("assistant")
# Names that hardly occur before a colon unless somebody speaks.
CERTAIN = {"user", "human", "prompter", "assistant", "ai", "bot", "chatbot", "gpt"}
_ROLE_OF = {name: ROLES.index(role) for role, names in SPEAKERS.items() for name in names.split()}
_NAMES = "|".join(sorted(_ROLE_OF, key=len, reverse=True))
# "User: ...", "### Assistant: ...", "[bot] ...", "<|user|> ...", "**Human**: ..."
_MARKER = re.compile(
    rf"\s*(?:#{{1,4}}\s*({_NAMES})\s*(?::|$)|\*\*({_NAMES}):?\*\*:?|\[({_NAMES})\]:?|<\|(?:im_start\|>)?({_NAMES})(?:\|>)?|({_NAMES})\s*:)\s*", re.I
)
_END = re.compile(r"\s*<\|(?:im_end|end|eot_id)\|>\s*$")
# A part holds about as many turns, or bytes of text, as these.
PART_TURNS, PART_BYTES = 20_000, 32 << 20
# Chance that a marker names another role than the speaker's.
MARKER_ERROR = 0.01
OUTPUT = "conv_id bigint, turn bigint, part int, role string, marked boolean, content string, rendered string"


def marked_role(line: str) -> tuple[int | None, str, bool]:
    """Role that a marker at the start of the line names, the marker, and whether it is certain: a
    word like "Model:" may as well belong to the text."""
    hit = _MARKER.match(line)
    if hit is None:
        return None, "", False
    name = next(filter(None, hit.groups())).lower()
    return _ROLE_OF[name], hit[0], hit[5] is None or name in CERTAIN


def line_kind(line: str) -> int:
    """What a line looks like: its length in four steps, whether it asks, whether it is a list
    item, heading or code."""
    size = min(3, len(line) // 60)
    return size * 4 + 2 * line.rstrip().endswith("?") + bool(re.match(r"\s*([-*•#`]|\d+[.)]\s)", line))


KINDS = 16


def split_turns(speaker: str | None, text: str | None) -> list[tuple[int | None, str, list[str]]]:
    """``(marked role, marker, lines)`` of each turn in one row; the lines lack the marker.

    A text is split only if it is clearly a dialogue: it starts with a marker, and both a user and an
    assistant speak, three times at least if the row has a speaker of its own. System and tool markers that
    may be ordinary words only count at its start. Any other text is one turn, whose speaker is the
    row's, or else the one that a certain marker at its start names.
    """
    given = _ROLE_OF.get((speaker or "").strip().lower())
    lines = _END.sub("", text or "").split("\n")
    first = next((i for i, line in enumerate(lines) if line.strip()), 0)
    marks = [marked_role(line) for line in lines]
    marks = [m if i == first or m[2] or m[0] in (USER, ASSISTANT) else (None, "", False) for i, m in enumerate(marks)]
    roles = [role for role, *_ in marks if role is not None]
    role, marker, certain = marks[first]
    if role is not None and {USER, ASSISTANT} <= {*roles} and len(roles) > 2 * (given is not None):
        turns: list[tuple[int | None, str, list[str]]] = []
        for line, (role, marker, _) in zip(lines[first:], marks[first:]):
            if role is None:
                turns[-1][2].append(line)
            else:
                turns.append((role, marker, [line[len(marker) :]]))
        return turns
    if certain and given in (None, role):
        return [(role, marker, [lines[first][len(marker) :], *lines[first + 1 :]])]
    return [(given, "", lines)]


class RoleModel:
    """Log chances of the first role, of each role after another, and of line kinds by role."""

    def __init__(self, counts: dict[tuple[str, int, int], int]):
        follows = np.ones((len(ROLES) + 1, len(ROLES)))
        kinds = np.ones((len(ROLES), KINDS))
        for (what, a, b), n in counts.items():
            (follows if what == "follows" else kinds)[a, b] += n
        self.follows = np.log(follows / follows.sum(axis=1, keepdims=True))
        self.kinds = np.log(kinds / kinds.sum(axis=1, keepdims=True))

    def evidence(self, marked: int | None, lines: list[str]) -> np.ndarray:
        seen = sum((n * self.kinds[:, k] for k, n in Counter(map(line_kind, lines)).items()), np.zeros(len(ROLES)))
        # The lines of a turn are alike; together they weigh as much as one.
        score = seen / max(1, len(lines))
        if marked is not None:
            score = score + math.log(MARKER_ERROR / (len(ROLES) - 1))
            score[marked] += math.log(1 - MARKER_ERROR) - math.log(MARKER_ERROR / (len(ROLES) - 1))
        return score

    def stretch(self, evidence: list[np.ndarray]) -> np.ndarray:
        """Best score from each role before these turns (last row: none before) to each at their end."""
        best = self.follows + evidence[0]
        for e in evidence[1:]:
            best = (best[:, :, None] + self.follows[None, :-1]).max(axis=1) + e
        return best

    def decode(self, evidence: list[np.ndarray], before: int, last: int | None) -> list[int]:
        """Viterbi path after role ``before`` (-1: none), ending in ``last`` if that is fixed."""
        best, back = self.follows[before] + evidence[0], []
        for e in evidence[1:]:
            steps = best[:, None] + self.follows[:-1]
            back.append(steps.argmax(axis=0))
            best = steps.max(axis=0) + e
        path = [int(best.argmax()) if last is None else last]
        for b in reversed(back):
            path.append(int(b[path[-1]]))
        return path[::-1]


def _conversations(table: pa.Table) -> Iterator[tuple]:
    """``(conv_id, [(turn, part, marker, marked role, lines)])`` of a part's rows, in order."""
    rows = table.select(["conv_id", "turn", "tie", "speaker", "text"]).to_pylist()
    rows.sort(key=lambda r: (r["conv_id"] is not None, r["conv_id"] or 0, r["turn"] is not None, r["turn"] or 0, r["tie"]))
    at = 0
    while at < len(rows):
        conv, turns = rows[at]["conv_id"], []
        while at < len(rows) and rows[at]["conv_id"] == conv:
            r = rows[at]
            turns += [(r["turn"], i, marker, role, lines) for i, (role, marker, lines) in enumerate(split_turns(r["speaker"], r["text"]))]
            at += 1
        yield conv, turns


def render(role: str, content: str) -> str:
    """One turn in canonical form."""
    return f"<|{role}|>\n{content}\n<|end|>\n"


def format_conversations(turns: DataFrame) -> DataFrame:
    """Recover the roles of all turns and render them.

    ``turns`` has ``conv_id, turn, role`` (the speaker as given, any spelling or null) and
    ``text``. Returns a row for each turn found: ``conv_id, turn, part`` (several if a text holds
    a transcript of its own), ``role``, ``marked`` (whether a marker named a speaker),
    ``content`` and ``rendered``. Joined in order, a conversation's rendered turns are its text.

    A text is split into turns only if it is clearly a dialogue (see :func:`split_turns`), and only
    markers that name the speaker are left out of the content.

    Null and empty texts are turns without content. Rows without a turn number come first, rows
    without a conversation id form one conversation; equal turn numbers are ordered by a hash
    of their content, and repeated rows all stay. An empty table gives no rows.
    """
    rows = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("tie"), F.col("role").alias("speaker"), "text")
    n, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = 1 + n // PART_TURNS + size // PART_BYTES
    rows = rows.repartitionByRange(parts, "conv_id", "turn", "tie").withColumn("stretch", F.spark_partition_id())
    dealt = stored(rows, "turns")

    def count(table: pa.Table) -> pa.Table:
        seen: Counter = Counter()
        for _, found in _conversations(table):
            last = len(ROLES)
            for *_, role, lines in found:
                if role is not None:
                    if last is not None:
                        seen["follows", last, role] += 1
                    seen.update(("kinds", role, line_kind(line)) for line in lines)
                last = role
        what, a, b = (list(c) for c in zip(*seen)) if seen else ([], [], [])
        return pa.table({"what": pa.array(what, pa.string()), "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "n": pa.array(seen.values(), pa.int64())})

    counts = dealt.groupBy("stretch").applyInArrow(count, "what string, a int, b int, n bigint").groupBy("what", "a", "b").agg(F.sum("n").alias("n"))
    model = RoleModel({(r["what"], r["a"], r["b"]): r["n"] for r in counts.collect()})

    # Conversations that lie in several parts: a part holds at most two of them.
    ends = dealt.groupBy("stretch").agg(F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last")).orderBy("stretch").collect()
    shared = {b["first"][0] for a, b in zip(ends, ends[1:]) if a["last"][0] == b["first"][0]}

    def sum_up(table: pa.Table) -> pa.Table:
        part = table["stretch"][:1]
        found = [(conv, model.stretch([model.evidence(r, lines) for *_, r, lines in t])) for conv, t in _conversations(table) if conv in shared]
        return pa.table(
            {
                "stretch": pa.array([part[0].as_py()] * len(found), pa.int32()),
                "conv_id": pa.array([c for c, _ in found], pa.int64()),
                "best": pa.array([m.ravel().tolist() for _, m in found], pa.list_(pa.float64())),
            }
        )

    borders: dict[tuple[int, int | None], tuple[int, int]] = {}
    if shared:
        chains = defaultdict(list)
        for r in dealt.groupBy("stretch").applyInArrow(sum_up, "stretch int, conv_id bigint, best array<double>").orderBy("stretch").collect():
            chains[r["conv_id"]].append((r["stretch"], np.array(r["best"]).reshape(len(ROLES) + 1, len(ROLES))))
        for conv, chain in chains.items():
            best, back = chain[0][1][-1], []
            for _, step in chain[1:]:
                total = best[:, None] + step[:-1]
                back.append(total.argmax(axis=0))
                best = total.max(axis=0)
            path = [int(best.argmax())]
            for b in reversed(back):
                path.append(int(b[path[-1]]))
            path = path[::-1]
            borders |= {(part, conv): (before, last) for (part, _), before, last in zip(chain, [-1, *path], path)}

    def decode(table: pa.Table) -> pa.Table:
        part = table["stretch"][0].as_py()
        out = []
        for conv, found in _conversations(table):
            before, last = borders.get((part, conv), (-1, None))
            path = model.decode([model.evidence(r, lines) for *_, r, lines in found], before, last)
            for role, (turn, i, marker, marked, lines) in zip(path, found):
                # A marker that names somebody else than the speaker belongs to the text.
                content = ((marker if role != marked else "") + "\n".join(lines)).strip()
                out.append((conv, turn, i, ROLES[role], marked is not None, content, render(ROLES[role], content)))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.string(), pa.string()]
        names = [f.split(" ")[0] for f in OUTPUT.split(", ")]
        return pa.table({n: pa.array(c, t) for n, t, c in zip(names, types, zip(*out))})

    return dealt.groupBy("stretch").applyInArrow(decode, OUTPUT)
