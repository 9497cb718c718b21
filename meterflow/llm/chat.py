"""Conversations rendered for training by a small, compiled template language.

A template is parsed into a syntax tree, constant parts are folded, and the tree
becomes Python closures. Templates can only read the values given to them, so they
are safe to take from a model's files. Text inside ``{% generation %}`` is what a
model learns to write; its character ranges form the loss mask.

    {% for m in messages %}<|turn|>{{ m.role | escape }}<|text|>...{% endfor %}

Expressions have text and integer literals, names, ``a.b``, ``a['b']``, ``+``,
``==``, ``!=``, ``in``, ``not``, ``and``, ``or``, parentheses and the filters
``escape``, ``trim``, ``upper`` and ``lower``. Statements are ``for``, ``if`` with
``elif`` and ``else``, and ``generation``. In a loop, ``loop.first``, ``loop.last``
and ``loop.index`` are known.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that could be taken for markers; a text that holds them is escaped.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = ("{% for m in messages %}<|turn|>{{ m.role | escape }}<|text|>"
            "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
            "{% else %}{{ m.text | escape }}{% endif %}<|end|>\n{% endfor %}")
#: A conversation is returned in parts of about this many characters.
PART_CHARS = 1 << 20

CONTROL = re.compile("|".join(map(re.escape, CONTROLS)) + r"|\\")
ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """Break every control string after its first character; doubles backslashes."""
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
TOKEN = re.compile(r"\s*(?:(?P<text>'[^']*'|\"[^\"]*\")|(?P<number>\d+)|(?P<name>[A-Za-z]\w*)|(?P<sign>==|!=|[+.|()\[\]]))")
TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)

#: A node is a tuple of its kind and its parts; ("const", value) is a known value.
Node = tuple
Piece = tuple[str, bool]


class Parser:
    """Parses one expression or statement."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            if not (m := TOKEN.match(source, at)):
                raise ValueError(f"unexpected text in template: {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        if self.tokens[0][1] in wanted and self.tokens[0][0] in ("name", "sign"):
            return self.tokens.pop(0)[1]
        return None

    def need(self, kind: str, value: str | None = None) -> str:
        if self.tokens[0][0] != kind or value not in (None, self.tokens[0][1]):
            raise ValueError(f"expected {value or kind} in template tag: {self.source!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> Node:
        node = self.either()
        self.need("end")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = fold("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = fold("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return fold("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.summed()
        while sign := self.take("==", "!=", "in"):
            node = fold(sign, node, self.summed())
        return node

    def summed(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = fold("+", node, self.filtered())
        return node

    def filtered(self) -> Node:
        node = self.single()
        while sign := self.take(".", "[", "|"):
            if sign == "|":
                name = self.need("name")
                if name not in FILTERS:
                    raise ValueError(f"unknown filter {name!r}")
                node = fold("filter", node, ("const", name))
            elif sign == ".":
                node = fold("item", node, ("const", self.need("name")))
            else:
                node = fold("item", node, self.either())
                self.need("sign", "]")
        return node

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            self.need("sign", ")")
            return node
        kind, value = self.tokens.pop(0)
        if kind == "text":
            return "const", value[1:-1]
        if kind == "number":
            return "const", int(value)
        if kind == "name":
            return ("const", value == "true") if value in ("true", "false") else ("name", value)
        raise ValueError(f"incomplete template tag: {self.source!r}")


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _item(values: Any, key: Any) -> Any:
    return values.get(key) if isinstance(values, dict) else None


OPERATIONS: dict[str, Callable] = {
    "or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "in": lambda a, b: _text(a) in _text(b), "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
    "filter": lambda a, name: FILTERS[name](_text(a)), "item": _item,
}


def fold(kind: str, *parts: Node) -> Node:
    """A node, or its value if all its parts are known."""
    if all(p[0] == "const" for p in parts):
        return "const", OPERATIONS[kind](*(p[1] for p in parts))
    return kind, *parts


def parse(template: str) -> list[Node]:
    """The syntax tree of a template, with neighbouring constant texts joined."""
    parts = [p for p in TAG.split(template) if p]
    body, closed = _body(parts, ())
    if closed or parts:
        raise ValueError("unbalanced template tags")
    return body


def _body(parts: list[str], until: tuple[str, ...]) -> tuple[list[Node], str]:
    nodes: list[Node] = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            node = ("write", Parser(part[2:-2]).whole())
        elif not part.startswith("{%"):
            node = ("write", ("const", part))
        else:
            tag = part[2:-2].strip()
            word = tag.split(None, 1)[0] if tag else ""
            if word in until:
                return nodes, tag
            node = _statement(word, tag[len(word):], parts)
        for node in node[1] if node[0] == "body" else [node]:
            if nodes and all(n[0] == "write" and n[1][0] == "const" for n in (nodes[-1], node)):
                node = ("write", ("const", _text(nodes.pop()[1][1]) + _text(node[1][1])))
            nodes.append(node)
    if until:
        raise ValueError(f"missing {until[-1]} in template")
    return nodes, ""


def _statement(word: str, rest: str, parts: list[str]) -> Node:
    if word == "for":
        tokens = Parser(rest)
        name = tokens.need("name")
        tokens.need("name", "in")
        values = tokens.whole()
        return "for", name, values, _body(parts, ("endfor",))[0]
    if word == "generation":
        return "generation", _body(parts, ("endgeneration",))[0]
    if word in ("if", "elif"):
        test = Parser(rest).whole()
        then, tag = _body(parts, ("elif", "else", "endif"))
        other: list[Node] = []
        if tag.startswith("elif"):
            other = [_statement("elif", tag[4:], parts)]
        elif tag == "else":
            other = _body(parts, ("endif",))[0]
        return ("body", then if test[1] else other) if test[0] == "const" else ("if", test, then, other)
    raise ValueError(f"unknown template statement {word!r}")


def _value(node: Node) -> Callable[[dict], Any]:
    """The closure that computes an expression."""
    kind, *parts = node
    if kind == "const":
        return lambda names, value=parts[0]: value
    if kind == "name":
        return lambda names, name=parts[0]: names.get(name)
    inner = [_value(p) for p in parts]
    if kind in ("and", "or"):
        first, second = inner
        return (lambda names: first(names) and second(names)) if kind == "and" else (lambda names: first(names) or second(names))
    if len(inner) == 1:
        return lambda names, run=OPERATIONS[kind], only=inner[0]: run(only(names))
    return lambda names, run=OPERATIONS[kind], a=inner[0], b=inner[1]: run(a(names), b(names))


def _writer(nodes: list[Node]) -> Callable[[dict, bool], Iterator[Piece]]:
    """The closure that renders a body as pieces of text and whether each is learnt."""
    steps = [_step(n) for n in nodes]

    def run(names: dict, learnt: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(names, learnt)
    return run


def _step(node: Node) -> Callable[[dict, bool], Iterator[Piece]]:
    kind, *parts = node
    if kind == "body":
        return _writer(parts[0])
    if kind == "write":
        value = _value(parts[0])
        return lambda names, learnt: iter([(_text(value(names)), learnt)])
    if kind == "generation":
        inner = _writer(parts[0])
        return lambda names, learnt: inner(names, True)
    if kind == "if":
        test, then, other = _value(parts[0]), _writer(parts[1]), _writer(parts[2])
        return lambda names, learnt: (then if test(names) else other)(names, learnt)
    name, values, body = parts[0], _value(parts[1]), _writer(parts[2])

    def loop(names: dict, learnt: bool) -> Iterator[Piece]:
        rest, done = iter(values(names) or ()), object()
        item, index = next(rest, done), 0
        while item is not done:
            after, index = next(rest, done), index + 1
            yield from body({**names, name: item, "loop": {"first": index == 1, "last": after is done, "index": index}}, learnt)
            item = after
    return loop


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces ``(text, learnt)``; reads one message ahead."""
    run = _writer(parse(template))
    return lambda messages: run({"messages": messages}, False)


FORMATTED = "conv_id bigint, part int, text string, learnt array<struct<start:int,end:int>>"


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """``(conv_id, part, text, learnt)``: each conversation rendered by ``template``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    left out. Null roles and texts are empty; turns without a number come
    first, and those that share one are ordered by role and text; repeated
    rows are repeated turns; rows with a null ``conv_id``
    form one conversation. A very long conversation comes in parts, numbered from 0
    and cut between pieces of the template, so that no task holds it whole. The rows
    of a conversation follow each other in order. ``learnt`` has the character ranges
    within ``text`` that a model learns to write.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        rows = ((r["conv_id"], r) for batch in batches for part in range(0, batch.num_rows, 1000) for r in batch.slice(part, 1000).to_pylist())
        for conv, group in groupby(rows, key=lambda r: r[0]):
            number, size, texts, learnt = 0, 0, [], []
            for text, inside in run({"role": r["role"] or "", "text": r["text"] or ""} for _, r in group):
                if size >= part_chars:
                    yield _part(conv, number, texts, learnt)
                    number, size, texts, learnt = number + 1, 0, [], []
                if inside:
                    learnt.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
            yield _part(conv, number, texts, learnt)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, FORMATTED)


def _part(conv: int | None, number: int, texts: list[str], learnt: list[dict]) -> pa.RecordBatch:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([number], pa.int32()), pa.array(["".join(texts)], pa.string()), pa.array([learnt], spans)],
                                      names=["conv_id", "part", "text", "learnt"])


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in the output of ``TEMPLATE``, given in parts."""
    rest = ""
    for part in parts:
        rest += part
        *turns, rest = rest.split(END + "\n")
        for turn in turns:
            role, text = turn.removeprefix(TURN).split(TEXT)
            yield unescape(role), unescape(text)
    if rest:
        raise ValueError("the conversation ends inside a turn")
