"""Chat formatting: templates compiled to closures that render conversations and mark what to learn."""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"({{.*?}}|{%.*?%})", re.DOTALL)
CONTROL = re.compile(r"[\\<>]")

#: Each turn stands between marks that no escaped text can hold; assistants' texts are to be learned.
TEMPLATE = (
    "{% for m in messages %}<turn {{ escape(m.role) }}>\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ escape(m.text) }}{% endgeneration %}"
    "{% else %}{{ escape(m.text) }}{% endif %}</turn>\n{% endfor %}"
)
TURN = re.compile(r"<turn ([^\\>]*(?:\\.[^\\>]*)*)>\n([^\\<]*(?:\\.[^\\<]*)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash before every character that could start or end a mark."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


#: All that a template can call.
FUNCTIONS = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class Output:
    """Rendered text, its length so far, and the spans that generation blocks cover."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Render = Callable[[dict, Output], None]


class Constant:
    """An expression whose value is known when the template is compiled."""

    def __init__(self, value: object):
        self.value = value

    def __call__(self, names: dict) -> object:
        return self.value


def compile_expression(source: str) -> Callable[[dict], object]:
    """A closure for one expression: names, fields, constants, ==, !=, in, and, or, not, + and :data:`FUNCTIONS`.

    Anything else is refused, so a template reaches nothing but its conversation. Parts
    without names are evaluated now.
    """
    def folded(parts: list, value: Callable[[dict], object]) -> Callable[[dict], object]:
        return Constant(value({})) if all(isinstance(p, Constant) for p in parts) else value

    def build(node: ast.AST) -> Callable[[dict], object]:
        match node:
            case ast.Constant(value=str() | int() | None):
                return Constant(node.value)
            case ast.Name():
                return lambda names, key=node.id: names[key]
            case ast.Attribute():
                own = build(node.value)
                return lambda names, key=node.attr: own(names)[key]
            case ast.UnaryOp(op=ast.Not()):
                own = build(node.operand)
                return folded([own], lambda names: not own(names))
            case ast.BoolOp():
                parts, whole = [build(x) for x in node.values], all if isinstance(node.op, ast.And) else any
                return folded(parts, lambda names: whole(p(names) for p in parts))
            case ast.BinOp(op=ast.Add()):
                a, b = build(node.left), build(node.right)
                return folded([a, b], lambda names: a(names) + b(names))
            case ast.Compare(ops=[ast.Eq() | ast.NotEq() | ast.In()]):
                a, b, kind = build(node.left), build(node.comparators[0]), type(node.ops[0])
                test = {ast.Eq: lambda x, y: x == y, ast.NotEq: lambda x, y: x != y, ast.In: lambda x, y: x in y}[kind]
                return folded([a, b], lambda names: test(a(names), b(names)))
            case ast.Call(func=ast.Name(id=name), args=[argument], keywords=[]) if name in FUNCTIONS:
                own, call = build(argument), FUNCTIONS[name]
                return folded([own], lambda names: call(own(names)))
        raise ValueError(f"a template cannot use {ast.unparse(node)!r}")

    return build(ast.parse(source.strip(), mode="eval").body)


def compile_template(source: str) -> Render:
    """A closure that renders ``source`` into an :class:`Output`.

    The language has ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}`` with
    ``{% else %}``, and ``{% generation %}``, whose output is marked for learning. Each
    block ends with ``{% end... %}``. Constant expressions become text, neighbouring
    texts become one, and branches that can never be taken are dropped.
    """
    tokens = [t for t in TAG.split(source) if t]

    def text(value: str) -> Render:
        def write(names: dict, out: Output) -> None:
            out.write(value)

        write.text = value
        return write

    def sequence(steps: list[Render]) -> Render:
        merged: list[Render] = []
        for constant, group in groupby(steps, lambda s: hasattr(s, "text")):
            merged += [text("".join(s.text for s in group))] if constant else group

        def run(names: dict, out: Output) -> None:
            for step in merged:
                step(names, out)

        return merged[0] if len(merged) == 1 else run

    def block(ends: tuple[str, ...]) -> tuple[Render, str]:
        steps: list[Render] = []
        while tokens:
            token = tokens.pop(0)
            if token.startswith("{{"):
                value = compile_expression(token[2:-2])
                steps.append(text(str(value.value)) if isinstance(value, Constant)
                             else lambda names, out, value=value: out.write(str(value(names))))
            elif token.startswith("{%"):
                word, _, rest = token[2:-2].strip().partition(" ")
                if word in ends:
                    return sequence(steps), word
                steps.append(statement(word, rest))
            else:
                steps.append(text(token))
        if ends:
            raise ValueError(f"missing {' or '.join(ends)}")
        return sequence(steps), ""

    def statement(word: str, rest: str) -> Render:
        if word == "for":
            name, _, items = rest.partition(" in ")
            each, (body, _) = compile_expression(items), block(("endfor",))

            def loop(names: dict, out: Output) -> None:
                for item in each(names):
                    body({**names, name.strip(): item}, out)

            return loop
        if word == "if":
            test, (yes, end) = compile_expression(rest), block(("else", "endif"))
            no = block(("endif",))[0] if end == "else" else text("")
            if isinstance(test, Constant):
                return yes if test.value else no
            return lambda names, out: (yes if test(names) else no)(names, out)
        if word == "generation":
            body, _ = block(("endgeneration",))

            def marked(names: dict, out: Output) -> None:
                start = out.length
                body(names, out)
                out.spans.append((start, out.length))

            return marked
        raise ValueError(f"a template has no {word!r}")

    return block(())[0]


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns in what :data:`TEMPLATE` has rendered."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` holds (start, end) code point offsets of the text to learn. Turns go by
    number, nulls first, then role and text; repeated rows are repeated turns. Null roles
    and texts are empty; rows without a conv_id form one conversation; an empty table
    gives an empty result; other columns are ignored. Rows stream through sorted, so a
    task holds one conversation at a time.
    """
    compile_template(template)  # refuse a bad template before any task starts

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        rows = (row for batch in batches for row in batch.astype({"conv_id": "Int64"}).itertuples(index=False, name=None))
        done = []
        for conv_id, own in groupby(rows, lambda row: None if row[0] is pd.NA else row[0]):
            out = Output()
            run({"messages": [{"role": role, "text": text} for _, role, text in own]}, out)
            done.append((conv_id, "".join(out.parts), [{"start": a, "end": b} for a, b in out.spans]))
            if len(done) == 256:
                yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"])
                done = []
        yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"])

    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", role, text).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInPandas(render, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")
