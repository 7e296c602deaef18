"""A small, sandboxed template language for chat formats, compiled to Python closures.

Templates print expressions (``{{ message.role }}``) and know four blocks: ``for`` over messages,
``if`` / ``elif`` / ``else``, and ``generation``, which marks the text that a model learns to
write.  Expressions have strings, whole numbers, names, attributes, ``~`` (join), ``==``, ``!=``,
``and``, ``or``, ``not``, parentheses and the given filters.  A template reaches nothing but the
values passed to it.

Compiling parses the text into a syntax tree of tuples, computes its constant parts, and turns the
rest into closures.  Rendering yields pieces one at a time and reads messages as it needs them, so a
conversation of any length takes the memory of one message.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

#: A rendered piece of text, and whether it stands in a ``generation`` block.
Piece = tuple[str, bool]
Scope = dict[str, object]

TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.S)
SYMBOL = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|().]))""")


class TemplateError(ValueError):
    """A template that cannot be compiled."""


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, text: str, filters: dict[str, Callable[[str], str]]):
        self.filters, self.symbols, at = filters, [], 0
        text = text.strip()
        while at < len(text):
            found = SYMBOL.match(text, at)
            if not found:
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.symbols.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.symbols.append((0, ""))

    def parse(self) -> tuple:
        tree = self._either()
        if self.symbols[0][0]:
            raise TemplateError(f"unexpected {self.symbols[0][1]!r}")
        return tree

    def _take(self, *values: str) -> str | None:
        kind, value = self.symbols[0]
        if kind in (3, 4) and value in values:
            return self.symbols.pop(0)[1]
        return None

    def _either(self) -> tuple:
        tree = self._both()
        while self._take("or"):
            tree = "or", tree, self._both()
        return tree

    def _both(self) -> tuple:
        tree = self._negated()
        while self._take("and"):
            tree = "and", tree, self._negated()
        return tree

    def _negated(self) -> tuple:
        if self._take("not"):
            return "not", self._negated()
        tree = self._joined()
        if sign := self._take("==", "!="):
            return sign, tree, self._joined()
        return tree

    def _joined(self) -> tuple:
        tree = self._filtered()
        while self._take("~"):
            tree = "~", tree, self._filtered()
        return tree

    def _filtered(self) -> tuple:
        tree = self._value()
        while self._take("|"):
            name = self.symbols.pop(0)[1]
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            tree = "filter", name, tree
        return tree

    def _value(self) -> tuple:
        if self._take("("):
            tree = self._either()
            if not self._take(")"):
                raise TemplateError("missing )")
            return tree
        kind, value = self.symbols.pop(0)
        if kind == 1:
            return "constant", value[1:-1]
        if kind == 2:
            return "constant", int(value)
        if kind != 3:
            raise TemplateError(f"expected a value, found {value!r}")
        tree = "name", value
        while self._take("."):
            tree = "attribute", tree, self.symbols.pop(0)[1]
        return tree


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "~": lambda a, b: f"{a}{b}",
    "not": lambda a: not a,
}


def fold(tree: tuple, filters: dict[str, Callable[[str], str]]) -> tuple:
    """Replace every operation on constants by its result."""
    kind = tree[0]
    if kind == "filter":
        inner = fold(tree[2], filters)
        return (("constant", filters[tree[1]](str(inner[1]))) if inner[0] == "constant"
                else ("filter", tree[1], inner))
    if kind in OPERATORS:
        parts = [fold(part, filters) for part in tree[1:]]
        if all(part[0] == "constant" for part in parts):
            return "constant", OPERATORS[kind](*[part[1] for part in parts])
        return kind, *parts
    return tree


def _closure(tree: tuple, filters: dict[str, Callable[[str], str]]) -> Callable[[Scope], object]:
    """A function of the scope that computes an expression."""
    kind = tree[0]
    if kind == "constant":
        return lambda scope: tree[1]
    if kind == "name":
        return lambda scope: scope.get(tree[1])
    if kind == "attribute":
        owner = _closure(tree[1], filters)
        return lambda scope: (owner(scope) or {}).get(tree[2])
    if kind == "filter":
        inner, change = _closure(tree[2], filters), filters[tree[1]]
        return lambda scope: change(str(inner(scope)))
    parts, operator = [_closure(part, filters) for part in tree[1:]], OPERATORS[kind]
    return lambda scope: operator(*[part(scope) for part in parts])


class Template:
    """A compiled template; ``render(messages=...)`` yields its pieces."""

    def __init__(self, text: str, filters: dict[str, Callable[[str], str]] | None = None):
        self._filters = {"trim": str.strip, "upper": str.upper, "lower": str.lower} | (filters or {})
        self._parts, start = [], 0
        for tag in TAG.finditer(text):
            self._parts += [("text", text[start:tag.start()]),
                            ("print", tag[1]) if tag[1] is not None else ("block", tag[2].strip())]
            start = tag.end()
        self._parts.append(("text", text[start:]))
        self.tree, end = self._block(())
        self._run = self._compile(self.tree, False)

    def _expression(self, text: str) -> tuple:
        return fold(_Expression(text, self._filters).parse(), self._filters)

    def _block(self, ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        """Nodes up to one of the ``ends``, and the tag that ended them."""
        nodes: list[tuple] = []
        while self._parts:
            kind, text = self._parts.pop(0)
            if kind != "block":
                value = ("constant", text) if kind == "text" else self._expression(text)
                if nodes and value[0] == "constant" and nodes[-1][0] == "print" \
                        and nodes[-1][1][0] == "constant":
                    value = "constant", f"{nodes.pop()[1][1]}{value[1]}"
                nodes.append(("print", value))
                continue
            word = text.split(" ", 1)[0]
            if word in ends:
                return nodes, text
            if loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", text, re.S):
                body, _ = self._block(("endfor",))
                nodes.append(("for", loop[1], self._expression(loop[2]), body))
            elif word == "generation":
                nodes.append(("generation", self._block(("endgeneration",))[0]))
            elif word == "if":
                nodes.append(self._choice(text[2:]))
            else:
                raise TemplateError(f"unexpected block {text!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def _choice(self, condition: str) -> tuple:
        body, end = self._block(("elif", "else", "endif"))
        other: list[tuple] = []
        if end.startswith("elif"):
            other = [self._choice(end[4:])]
        elif end == "else":
            other, _ = self._block(("endif",))
        return "if", self._expression(condition), body, other

    def _compile(self, nodes: list[tuple], generated: bool) -> Callable[[Scope], Iterator[Piece]]:
        steps = [self._step(node, generated) for node in nodes]

        def run(scope: Scope) -> Iterator[Piece]:
            for step in steps:
                yield from step(scope)
        return run

    def _step(self, node: tuple, generated: bool) -> Callable[[Scope], Iterable[Piece]]:
        kind = node[0]
        if kind == "print":
            if node[1][0] == "constant":
                fixed = [(str(node[1][1]), generated)] if node[1][1] != "" else []
                return lambda scope: fixed
            value = _closure(node[1], self._filters)
            return lambda scope: [(str(value(scope)), generated)]
        if kind == "generation":
            return self._compile(node[1], True)
        if kind == "if":
            test = _closure(node[1], self._filters)
            yes, no = self._compile(node[2], generated), self._compile(node[3], generated)
            return lambda scope: yes(scope) if test(scope) else no(scope)
        name, items, body = node[1], _closure(node[2], self._filters), self._compile(node[3], generated)

        def loop(scope: Scope) -> Iterator[Piece]:
            for item in items(scope) or ():
                yield from body({**scope, name: item})
        return loop

    def render(self, **values: object) -> Iterator[Piece]:
        return self._run(values)
