"""A small, sandboxed template language for conversations, compiled to Python closures.

Templates hold text, ``{{ value }}``, ``{% for x in xs %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}``, which marks what a model
should learn to write. Values are strings, whole numbers, names, ``a.b`` or
``a['b']``, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not`` and ``| filter``. A
template can read the values it is given and call the filters below; it reaches no
Python attribute or function.

The source becomes a syntax tree, constant parts of the tree are folded, and each
node becomes a closure. Rendering yields pieces one by one, so a conversation of any
length passes through without being held.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

TOKEN = re.compile(r"\s*(?:(\d+)|'([^'\\]*)'|\"([^\"\\]*)\"|([A-Za-z_]\w*)|(==|!=|[+.|()\[\]]))")


class TemplateError(ValueError):
    """The template's source is not valid."""


# Control strings begin with "<|". One more backslash inside each keeps texts apart from them.
def escape(text: Any) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: Any) -> str:
    """Also free of line ends, for text that one line must hold."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[Any], Any]] = {"escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}


@dataclass(frozen=True)
class Node:
    """kind: text, value, name, item, call, not, and, or, ==, !=, +, output, for, if, generation, block."""

    kind: str
    parts: tuple = ()
    value: Any = None


class Parser:
    def __init__(self, source: str):
        self.pieces = [p for p in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S) if p]
        self.at = 0

    def block(self, *ends: str) -> tuple[Node, str]:
        """Nodes up to one of the closing tags, and that tag."""
        nodes = []
        while self.at < len(self.pieces):
            piece = self.pieces[self.at]
            self.at += 1
            if piece.startswith("{{"):
                nodes.append(Node("output", (self.expression(piece[2:-2]),)))
            elif piece.startswith("{%"):
                tag = piece[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return Node("block", tuple(nodes)), tag
                nodes.append(self.statement(word, rest))
            else:
                nodes.append(Node("text", value=piece))
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return Node("block", tuple(nodes)), ""

    def statement(self, word: str, rest: str) -> Node:
        if word == "for":
            name, found, over = rest.partition(" in ")
            if not found or not name.strip().isidentifier():
                raise TemplateError(f"not a loop: {rest}")
            return Node("for", (self.expression(over), self.block("endfor")[0]), name.strip())
        if word == "generation":
            return Node("generation", (self.block("endgeneration")[0],))
        if word == "if":
            body, end = self.block("endif", "else", "elif")
            other = Node("block")
            if end.startswith("elif"):
                other = self.statement("if", end[5:])
            elif end == "else":
                other = self.block("endif")[0]
            return Node("if", (self.expression(rest), body, other))
        raise TemplateError(f"unknown tag: {word}")

    def expression(self, source: str) -> Node:
        tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read: {source[at:]}")
            number, single, double, name, sign = m.groups()
            tokens.append(("value", int(number)) if number else ("value", single if single is not None else double) if name is None and sign is None else ("name", name) if name else ("sign", sign))
            at = m.end()
        tokens.append(("end", None))
        node, at = self.either(tokens, 0)
        if tokens[at][0] != "end":
            raise TemplateError(f"cannot read: {source}")
        return node

    def chain(self, tokens, at, below, kind: str, *signs: str):
        """Operands of ``below`` joined by any of ``signs``, from left to right."""
        node, at = below(tokens, at)
        while tokens[at][0] == kind and tokens[at][1] in signs:
            right, after = below(tokens, at + 1)
            node, at = Node(tokens[at][1], (node, right)), after
        return node, at

    def either(self, tokens, at):
        return self.chain(tokens, at, self.both, "name", "or")

    def both(self, tokens, at):
        return self.chain(tokens, at, self.negation, "name", "and")

    def negation(self, tokens, at):
        if tokens[at] == ("name", "not"):
            node, at = self.negation(tokens, at + 1)
            return Node("not", (node,)), at
        return self.chain(tokens, at, self.total, "sign", "==", "!=")

    def total(self, tokens, at):
        return self.chain(tokens, at, self.single, "sign", "+")

    def single(self, tokens, at):
        kind, value = tokens[at]
        if kind == "value" or kind == "name":
            node, at = Node(kind, value=value), at + 1
        elif (kind, value) == ("sign", "("):
            node, at = self.either(tokens, at + 1)
            at = self.closed(tokens, at, ")")
        else:
            raise TemplateError(f"unexpected {value or 'end'}")
        while tokens[at][0] == "sign" and tokens[at][1] in (".", "[", "|"):
            sign, (kind, value) = tokens[at][1], tokens[at + 1]
            at += 2
            if sign == "|":
                if value not in FILTERS:
                    raise TemplateError(f"unknown filter: {value}")
                node = Node("call", (node,), value)
            elif kind == ("name" if sign == "." else "value"):
                node = Node("item", (node,), value)
                at = self.closed(tokens, at, "]") if sign == "[" else at
            else:
                raise TemplateError(f"unexpected {value}")
        return node, at

    @staticmethod
    def closed(tokens, at, sign):
        if tokens[at] != ("sign", sign):
            raise TemplateError(f"missing {sign}")
        return at + 1


OPERATIONS: dict[str, Callable] = {
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
}


def folded(node: Node) -> Node:
    """The same tree with constant values computed, dead branches gone and texts joined."""
    node = replace(node, parts=tuple(map(folded, node.parts)))
    constant = bool(node.parts) and all(p.kind == "value" for p in node.parts)
    if constant and node.kind in OPERATIONS:
        return Node("value", value=OPERATIONS[node.kind](*(p.value for p in node.parts)))
    if constant and node.kind == "call":
        return Node("value", value=FILTERS[node.value](node.parts[0].value))
    if constant and node.kind == "output":
        return Node("text", value=str(node.parts[0].value))
    if node.kind == "if" and node.parts[0].kind == "value":
        return node.parts[1] if node.parts[0].value else node.parts[2]
    if node.kind == "block":
        parts: list[Node] = []
        for part in node.parts:
            for p in part.parts if part.kind == "block" else (part,):
                if p.kind == "text" and parts and parts[-1].kind == "text":
                    parts[-1] = Node("text", value=parts[-1].value + p.value)
                else:
                    parts.append(p)
        return replace(node, parts=tuple(parts))
    return node


def valued(node: Node) -> Callable[[dict], Any]:
    """A closure that computes an expression from the names it may read."""
    if node.kind == "value":
        return lambda names: node.value
    if node.kind == "name":
        return lambda names: names.get(node.value, "")
    first = valued(node.parts[0])
    if node.kind == "item":
        return lambda names: item if isinstance(it := first(names), dict) and (item := it.get(node.value)) is not None else ""
    if node.kind == "call":
        call = FILTERS[node.value]
        return lambda names: call(first(names))
    if node.kind == "not":
        return lambda names: not first(names)
    second = valued(node.parts[1])
    if node.kind == "and":
        return lambda names: first(names) and second(names)
    if node.kind == "or":
        return lambda names: first(names) or second(names)
    operation = OPERATIONS[node.kind]
    return lambda names: operation(first(names), second(names))


Piece = tuple[str, bool]  # text, and whether a model should learn to write it


def rendered(node: Node, learn: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """A closure that yields a node's output piece by piece."""
    if node.kind == "text":
        piece = (node.value, learn)
        return lambda names: iter((piece,))
    if node.kind == "output":
        value = valued(node.parts[0])
        return lambda names: iter(((str(value(names)), learn),))
    if node.kind == "generation":
        return rendered(node.parts[0], True)
    if node.kind == "if":
        test, then, other = valued(node.parts[0]), rendered(node.parts[1], learn), rendered(node.parts[2], learn)
        return lambda names: then(names) if test(names) else other(names)
    if node.kind == "for":
        values, body = valued(node.parts[0]), rendered(node.parts[1], learn)

        def loop(names: dict) -> Iterator[Piece]:
            for value in values(names):
                yield from body(names | {node.value: value})

        return loop
    parts = [rendered(p, learn) for p in node.parts]

    def block(names: dict) -> Iterator[Piece]:
        for part in parts:
            yield from part(names)

    return block


def compiled(source: str) -> Callable[[dict], Iterator[Piece]]:
    """Compile a template. The closure takes the names it may read."""
    return rendered(folded(Parser(source).block()[0]))
