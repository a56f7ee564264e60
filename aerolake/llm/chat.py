"""Bring chat records of different layouts into turns, and turns into marked training text."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Layouts: their field paths ([] for the elements of a list) and, in order, where turns come
#: from: (role, path of the text), with a path for the role if it starts with "@".
LAYOUTS = {
    "turn": [("@role", "text")],
    "prompt": [("user", "prompt"), ("assistant", "response")],
    "completion": [("user", "prompt"), ("assistant", "completion")],
    "instruction": [("user", "instruction"), ("assistant", "output")],
    "instruction with input": [("user", "instruction"), ("user", "input"), ("assistant", "output")],
    "messages": [("@messages[].role", "messages[].content")],
    "shared chat": [("@conversations[].from", "conversations[].value")],
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
START, END = "<|turn|>", "<|end|>"

_known = {path for turns in LAYOUTS.values() for role, text in turns for path in (role[1:] * (role[0] == "@"), text) if path}
# A backslash goes between the first two characters of anything that could be a control string.
_control = re.compile(r"\\|(?<=<)(?=[|/s])|(?<=\[)(?=/?INST\])")


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all values nested in ``value``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> int:
    """Hash of those paths that any layout uses, so that extra fields don't matter."""
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths & _known)))


BY_FINGERPRINT = {
    fingerprint({p for role, text in turns for p in (role.lstrip("@"), text)}): turns for turns in LAYOUTS.values()
}


def _values(record, path: str) -> list:
    head, more, rest = path.partition("[].")
    return [item.get(rest) for item in record[head]] if more else [record.get(head)]


def record_turns(record) -> list[tuple[str, str]] | None:
    """(role, text) of each turn of a record; None if its layout is not known."""
    mapping = BY_FINGERPRINT.get(fingerprint(field_paths(record))) if isinstance(record, dict) else None
    if mapping is None:
        return None
    turns = []
    for role, path in mapping:
        texts = _values(record, path)
        roles = _values(record, role[1:]) if role[0] == "@" else [role] * len(texts)
        turns += [(ROLES.get(r, r) or "", t or "") for r, t in zip(roles, texts)]
    return [(r if isinstance(r, str) else json.dumps(r), t if isinstance(t, str) else json.dumps(t)) for r, t in turns]


def escape(text: str) -> str:
    return _control.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The marked turn, and the part of it that training learns from (empty unless assistant)."""
    head = START + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body) * (role == "assistant")


def read_turn(formatted: str) -> tuple[str, str]:
    role, body = re.fullmatch(r"<\|turn\|>((?:\\.|[^\\\n])*)\n(.*)<\|end\|>", formatted, re.DOTALL).groups()
    return unescape(role), unescape(body)


def format_records(records: DataFrame) -> DataFrame:
    """Marked text for chat ``records``: ``conv_id``, ``turn`` (position) and ``record`` (JSON).

    A record holds one turn or a whole conversation; the hash of its nested field paths selects
    the declared mapping in ``LAYOUTS``.  Returns one row per turn: ``conv_id``, ``turn``, ``part``
    (number of the turn within its record), ``formatted``, ``loss_start`` and ``loss_end``
    (characters of ``formatted`` to learn from).  A conversation's text is its rows' ``formatted``
    in order.  Null texts and roles count as empty, repeated rows are kept, and an empty table
    gives no rows.  A record of unknown layout or that is no JSON gives one row whose
    ``formatted`` is null, so that nothing is lost unseen.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, turn, record in zip(frame["conv_id"], frame["turn"], frame["record"]):
                try:
                    turns = record_turns(json.loads(record or "null"))
                except ValueError:
                    turns = None
                rows += [(conv, turn, i, *format_turn(*t)) for i, t in enumerate(turns or [])]
                if turns is None:
                    rows.append((conv, turn, 0, None, 0, 0))
            out = pd.DataFrame(rows, columns=["conv_id", "turn", "part", "formatted", "loss_start", "loss_end"])
            yield out.astype({"conv_id": "Int64", "turn": "Int64"})

    return records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record").mapInPandas(
        run, "conv_id long, turn long, part int, formatted string, loss_start int, loss_end int"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read each conversation back from ``format_records`` and fingerprint what it says.

    Rows of one conversation pass a task in order and are hashed as they come, so its length
    does not matter.  Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break of each turn), ``loss_chars``, ``loss_sha256`` (texts to learn from) and
    ``formatted_chars``.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state, done = None, None, []
        for frame in frames:
            for conv, text, start, end in zip(
                frame["conv_id"].astype("Int64"), frame["formatted"], frame["loss_start"], frame["loss_end"]
            ):
                conv = None if pd.isna(conv) else int(conv)
                if state is None or conv != now:
                    if state:
                        done.append(finish(now, state))
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                learnt = unescape(text[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(text)
            yield table(done)
            done = []
        if state:
            yield table([finish(now, state)])

    def finish(conv, state) -> tuple:
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def table(rows: list[tuple]) -> pd.DataFrame:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return (
        formatted.where("formatted is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "part", "formatted")
        .mapInPandas(
            run,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )


def conversation_table_digests(conversations: DataFrame) -> DataFrame:
    """Format a table with one turn per row (``conv_id``, ``turn``, ``role``, ``text``) and read it back."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return conversation_digests(format_records(conversations.select("conv_id", "turn", record.alias("record"))))
