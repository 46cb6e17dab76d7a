"""Chat formatting: records of many layouts become canonical turns, and turns become training text.

A record's layout is the set of its nested field paths. The hash of that set selects a
mapping, which says in data where turns, roles and texts are. The template marks
turns with control strings; where a text contains one, a backslash inside it breaks
it, and texts are read back by taking the backslashes out again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ESCAPE, NEWLINE = "\\", "\n"
# Strings that common chat templates give a meaning to.
CONTROL_STRINGS = (START, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")
_ESCAPED = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_TURN = re.compile(rf"{re.escape(START)}((?:\\.|[^\\\n])*)\n(.*?){re.escape(END)}\n", re.S)
ASSISTANT = "assistant"


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``turns`` is the path of an array of turns with their ``role`` and ``text``; a
    record without an array has ``parts``: for each turn its role and the path of its text, joined
    with a blank line where several follow each other in one role. ``order`` places
    a record that is a single turn among those of the same conversation.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, str], ...] = ()
    order: str = ""


# Each layout's field paths; [] is an array's elements.
LAYOUTS = {
    ("messages", "messages[].content", "messages[].role"): Mapping("messages", "role", "content"),
    ("conversations", "conversations[].from", "conversations[].value"): Mapping("conversations", "from", "value"),
    ("turns", "turns[].role", "turns[].text"): Mapping("turns", "role", "text"),
    ("completion", "prompt"): Mapping(parts=(("user", "prompt"), (ASSISTANT, "completion"))),
    ("prompt", "response"): Mapping(parts=(("user", "prompt"), (ASSISTANT, "response"))),
    ("instruction", "output"): Mapping(parts=(("user", "instruction"), (ASSISTANT, "output"))),
    ("input", "instruction", "output"): Mapping(parts=(("user", "instruction"), ("user", "input"), (ASSISTANT, "output"))),
    ("instruction", "output", "system"): Mapping(parts=(("system", "system"), ("user", "instruction"), (ASSISTANT, "output"))),
    ("role", "text", "turn"): Mapping(role="role", text="text", order="turn"),
}
# Names that datasets give to the same role.
ROLES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all fields nested in a record."""
    if isinstance(value, dict):
        for name, inner in value.items():
            here = f"{path}.{name}" if path else name
            yield here
            yield from field_paths(inner, here)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")


def fingerprint(paths: Iterator[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(set(paths))).encode(), digest_size=8).hexdigest()


@lru_cache(maxsize=1)
def _mappings() -> dict[str, Mapping]:
    return {fingerprint(iter(paths)): mapping for paths, mapping in LAYOUTS.items()}


@lru_cache(maxsize=4096)
def select_mapping(paths: tuple[str, ...]) -> Mapping | None:
    """The mapping for records with these field paths: that of their fingerprint, or else of the largest layout they contain.

    So further fields, such as a speaker's name or a source, don't matter.
    """
    known = _mappings().get(fingerprint(iter(paths)))
    contained = [layout for layout in LAYOUTS if set(layout) <= set(paths)]
    return known or (_mappings()[fingerprint(iter(max(contained, key=len)))] if contained else None)


def _text(value: object) -> str:
    if value is not None and not isinstance(value, str):
        raise ValueError(f"a {type(value).__name__} where a text should be")
    return value or ""


def canonical_turns(record: str | None) -> list[tuple[int, str, str]]:
    """(position, role, text) of each turn of a JSON record. Null texts and roles are empty.

    A record that is null, no JSON object or of an unknown layout is refused by a ``ValueError`` that names its field paths.
    """
    fields = json.loads(record or "null")
    paths = tuple(sorted(set(field_paths(fields))))
    if isinstance(fields, dict) and any(m.turns and fields.get(m.turns) == [] for m in LAYOUTS.values()):
        return []  # an empty list of turns
    mapping = select_mapping(paths) if isinstance(fields, dict) else None
    if mapping is None:
        raise ValueError(f"unknown record layout: {list(paths)}")
    if mapping.turns:
        if not all(isinstance(turn, dict) for turn in fields[mapping.turns]):
            raise ValueError(f"a turn without fields: {list(paths)}")
        roles = [_text(turn.get(mapping.role)) for turn in fields[mapping.turns]]
        return [(i, ROLES.get(role, role), _text(turn.get(mapping.text)))
                for i, (role, turn) in enumerate(zip(roles, fields[mapping.turns]))]
    if mapping.order:
        order = fields[mapping.order] or 0
        if not isinstance(order, int):
            raise ValueError(f"a {type(order).__name__} where a turn's number should be")
        return [(order, _text(fields[mapping.role]), _text(fields[mapping.text]))]
    turns: list[tuple[int, str, str]] = []
    for role, path in mapping.parts:
        text = _text(fields[path])
        if turns and turns[-1][1] == role:
            text = f"{turns.pop()[2]}\n\n{text}" if text else turns.pop()[2]
        turns.append((len(turns), role, text))
    return turns


def refused_records(records: DataFrame) -> DataFrame:
    """The records (conv_id, record, reason) that ``format_records`` leaves out, as no turns can be read from them."""
    @F.pandas_udf("string")
    def reason(values: pd.Series) -> pd.Series:
        return pd.Series([_refusal(record) for record in values], dtype=object)
    return records.select("conv_id", "record", reason("record").alias("reason")).where("reason is not null")


def _refusal(record: str | None) -> str | None:
    try:
        canonical_turns(record)
    except ValueError as error:
        return str(error)
    return None


def escape(text: str) -> str:
    """``text`` with a backslash before every backslash, and before the second character of every control string."""
    return _ESCAPED.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and from where to where the loss counts: the assistant's words."""
    head = f"{START}{escape(role).replace(NEWLINE, f"{ESCAPE}{NEWLINE}")}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + (len(body) if role == ASSISTANT else 0)


def format_records(records: DataFrame) -> DataFrame:
    """The training text of JSON records, turn by turn: (conv_id, position, formatted, loss_start, loss_end).

    ``records`` has ``conv_id`` and ``record``. A conversation's text is its turns in the
    order of ``position``, then of the text; its loss mask covers the code points from
    ``loss_start`` to ``loss_end`` of each. Turns are kept apart, so a
    conversation of any length needs no more memory than its longest turn. Records without readable
    turns are left out; ``refused_records`` lists them.
    """
    def turns(record: str | None) -> list[tuple[int, str, str]]:
        try:
            return canonical_turns(record)
        except ValueError:
            return []

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(conv_id, position, *format_turn(role, text)) for conv_id, record in zip(batch["conv_id"], batch["record"])
                    for position, role, text in turns(record)]
            yield pd.DataFrame(rows, columns=["conv_id", "position", "formatted", "loss_start", "loss_end"])

    return records.select("conv_id", "record").mapInPandas(
        convert, "conv_id long, position long, formatted string, loss_start int, loss_end int")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, their digest, and length and digest of what the loss counts.

    Conversations are sorted across tasks and read as a stream, one turn at a time.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, rows = None, []
        turns = n_turns = loss = loss_chars = chars = None
        for batch in batches:
            for conv_id, text, start, end in zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if current is None or conv_id != current:
                    if current is not None:
                        rows.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, n_turns, loss_chars, chars = conv_id, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, body in _TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                    n_turns += 1
                counted = unescape(text[start:end])
                loss.update(counted.encode())
                loss_chars += len(counted)
                chars += len(text)
            yield pd.DataFrame(rows, columns=names)
            rows = []
        if current is not None:
            yield pd.DataFrame([(current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position", "formatted")
    return ordered.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def turn_records(rows: DataFrame) -> DataFrame:
    """Rows of one turn each (conv_id, turn, role, text) as JSON records."""
    return rows.select("conv_id", F.to_json(F.struct("turn", "role", "text"), {"ignoreNullFields": "false"}).alias("record"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn, and report on each what its training text holds.

    Null texts and roles are empty, a null ``turn`` counts as 0, and turns with the same number follow in the
    order of their text. Repeated rows are repeated turns. Rows without ``conv_id`` belong
    to no conversation and are left out. An empty table gives none.
    """
    return conversation_digests(format_records(turn_records(rows.filter("conv_id is not null"))))
