"""Conversations as training text, by templates that are compiled once.

The template language has ``{{ value }}``, ``{% for x in list %}``, ``{% if %}`` with
``elif`` and ``else``, ``{% generation %}`` around what a model should learn to write,
string and number literals, ``.name`` and ``[...]`` on the given data, comparisons,
``and``/``or``/``not``, ``~`` to join texts, and the filters in ``FILTERS``. A template
can reach nothing but the data it is given: no calls, no attributes of objects.

Compiling parses the template into a syntax tree, folds what is constant (joined
literals, filters of literals, branches with a fixed condition, neighbouring text),
and turns the rest into Python closures.

Control strings inside texts are escaped with a backslash, reversibly, so no text
can open or close a turn. A null role or text is empty; rows of a conversation are
ordered by turn (null first), then role, then text; repeated rows stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

TURNS = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)

_opens = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROL)) + ")(.)", re.S)
_escaped = re.compile(r"\\(.)", re.S)
_turn = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Breaks up every control string: a backslash follows its first character.
    Backslashes of the text are doubled."""
    return _opens.sub(lambda m: (m[1] or "\\") + "\\", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1", text)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda x: escape(_text(x)),
    "trim": lambda x: _text(x).strip(),
    "upper": lambda x: _text(x).upper(),
    "lower": lambda x: _text(x).lower(),
    "length": len,
}


def _text(x: Any) -> str:
    return "" if x is None else str(x)


class TemplateError(ValueError):
    """The template can't be parsed; the message says where."""


# Parsing. A tree node is a tuple: its kind, then its parts.

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:(\d+)|('[^']*'|"[^"]*")|([A-Za-z_]\w*)|(==|!=|<=|>=|[<>~|.\[\]()]))""")


class _Expression:
    """Reads one expression by descending through the operators' precedence."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.strip()
        while at < len(source):
            m = _TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:at + 10]!r} in {self.source!r}")
            self.tokens.append(m.group().strip())
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and (not wanted or self.tokens[self.at] in wanted):
            self.at += 1
            return self.tokens[self.at - 1]
        return None

    def need(self, what: str) -> None:
        if not self.take(what):
            raise TemplateError(f"{what!r} is missing in {self.source!r}")

    def whole(self) -> tuple:
        tree = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at]!r} in {self.source!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        while op := self.take("==", "!=", "<", ">", "<=", ">="):
            tree = (op, tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("~"):
            tree = ("~", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while self.take("|"):
            name = self.take()
            if name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            tree = ("filter", name, tree)
        return tree

    def value(self) -> tuple:
        token = self.take()
        if token is None:
            raise TemplateError(f"{self.source!r} ends too early")
        if token == "(":
            tree = self.either()
            self.need(")")
        elif token.isdigit():
            tree = ("const", int(token))
        elif token[0] in "'\"":
            tree = ("const", token[1:-1])
        elif token in ("true", "false", "none"):
            tree = ("const", {"true": True, "false": False}.get(token))
        elif token[0].isalpha() or token[0] == "_":
            tree = ("name", token)
        else:
            raise TemplateError(f"unexpected {token!r} in {self.source!r}")
        while op := self.take(".", "["):
            if op == ".":
                tree = ("item", tree, ("const", self.take()))
            else:
                tree = ("item", tree, self.either())
                self.need("]")
        return tree


def parse(source: str) -> list[tuple]:
    """The syntax tree of a template."""
    parts = iter(_PARTS.split(source))

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        for part in parts:
            if part.startswith("{{"):
                nodes.append(("show", _Expression(part[2:-2]).whole()))
            elif not part.startswith("{%"):
                nodes.append(("show", ("const", part)))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, part[2:-2].strip()
                if word == "for":
                    m = re.fullmatch(r"(\w+)\s+in\s+(.*)", rest.strip(), re.S)
                    if not m:
                        raise TemplateError(f"can't read {part!r}")
                    nodes.append(("for", m[1], _Expression(m[2]).whole(), block("endfor")[0]))
                elif word == "if":
                    nodes.append(branch(rest))
                elif word == "generation":
                    nodes.append(("generation", block("endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected {part!r}")
        if ends:
            raise TemplateError(f"{ends[0]!r} is missing")
        return nodes, ""

    def branch(condition: str) -> tuple:
        then, end = block("endif", "else", "elif")
        other = [branch(end[4:])] if end.startswith("elif") else block("endif")[0] if end == "else" else []
        return ("if", _Expression(condition).whole(), then, other)

    return block()[0]


# Folding and compiling.

_BINARY: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    ">": lambda a, b: a > b,
    "<=": lambda a, b: a <= b,
    ">=": lambda a, b: a >= b,
    "~": lambda a, b: _text(a) + _text(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def fold_value(tree: tuple) -> tuple:
    """An expression with its constant parts worked out."""
    kind, *parts = tree
    if kind in ("const", "name"):
        return tree
    parts = [fold_value(p) if isinstance(p, tuple) else p for p in parts]
    tree = (kind, *parts)
    if kind != "item" and all(p[0] == "const" for p in parts if isinstance(p, tuple)):
        return ("const", compile_value(tree)({}))
    return tree


def fold(nodes: list[tuple]) -> list[tuple]:
    """A template's tree without fixed branches, with neighbouring text as one node."""
    out: list[tuple] = []
    nodes = list(nodes)
    while nodes:
        kind, *parts = nodes.pop(0)
        if kind == "show":
            value = fold_value(parts[0])
            if value[0] == "const":
                value = ("const", _text(value[1]))
                if not value[1]:
                    continue
                if out and out[-1][0] == "show" and out[-1][1][0] == "const":
                    value = ("const", out.pop()[1][1] + value[1])
            out.append(("show", value))
        elif kind == "if":
            condition = fold_value(parts[0])
            if condition[0] == "const":
                nodes[:0] = parts[1] if condition[1] else parts[2]
            else:
                out.append(("if", condition, fold(parts[1]), fold(parts[2])))
        elif kind == "for":
            out.append(("for", parts[0], fold_value(parts[1]), fold(parts[2])))
        else:
            out.append((kind, fold(parts[0])))
    return out


def _item(of: Any, key: Any) -> Any:
    if isinstance(of, dict):
        return of.get(key)
    return of[key] if isinstance(of, (list, str)) and isinstance(key, int) and -len(of) <= key < len(of) else None


def compile_value(tree: tuple) -> Callable[[dict], Any]:
    kind, *parts = tree
    if kind == "const":
        return lambda data, value=parts[0]: value
    if kind == "name":
        return lambda data, name=parts[0]: data.get(name)
    if kind == "filter":
        return lambda data, f=FILTERS[parts[0]], of=compile_value(parts[1]): f(of(data))
    if kind == "not":
        return lambda data, of=compile_value(parts[0]): not of(data)
    op = _item if kind == "item" else _BINARY[kind]
    return lambda data, a=compile_value(parts[0]), b=compile_value(parts[1]): op(a(data), b(data))


class Output:
    """The text written so far and the spans that a model should learn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def compile_nodes(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    steps = [_compile_node(n) for n in nodes]

    def run(data: dict, out: Output) -> None:
        for step in steps:
            step(data, out)

    return run


def _compile_node(node: tuple) -> Callable[[dict, Output], None]:
    kind, *parts = node
    if kind == "show":
        value = compile_value(parts[0])
        return lambda data, out: out.write(_text(value(data)))
    if kind == "if":
        condition, then, other = compile_value(parts[0]), compile_nodes(parts[1]), compile_nodes(parts[2])
        return lambda data, out: (then if condition(data) else other)(data, out)
    if kind == "for":
        name, items, body = parts[0], compile_value(parts[1]), compile_nodes(parts[2])

        def loop(data: dict, out: Output) -> None:
            for item in items(data) or []:
                body(data | {name: item}, out)

        return loop
    body = compile_nodes(parts[0])

    def generation(data: dict, out: Output) -> None:
        start = out.size
        body(data, out)
        out.learned.append((start, out.size))

    return generation


class Template:
    """A compiled template: ``render(data)`` gives the text and its learned spans."""

    def __init__(self, source: str):
        self.run = compile_nodes(fold(parse(source)))

    def render(self, data: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        self.run(data, out)
        return "".join(out.parts), out.learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn, back from text in the ``TURNS`` format."""
    return [(unescape(role), unescape(text)) for role, text in _turn.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Rows (conv_id, turn, role, text) to one row per conversation: conv_id, the
    formatted text, and the learned spans as [start, end) in characters."""
    Template(template)  # a faulty template fails here, not in a task
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template)
        for batch in batches:
            found = [compiled.render({"turns": t}) for t in batch.column(1).to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in found], pa.string()), spans], names=["conv_id", "formatted", "learned"])

    return rows.mapInArrow(render, "conv_id long, formatted string, learned array<struct<start: long, end: long>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: the turns and the
    learned text, as counts and digests."""

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                back = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                out.append((conv, len(back), sha("".join(f"{r}\n{t}\n" for r, t in back)), len(learned), sha(learned), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=names)

    return format_conversations(turns).mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
