"""Stack-trace metric names: encoding sampled stacks and decoding stored names.

A sampled stack (leaf first) is stored as one metric ``cpu.trace.<frame>.<frame>...``
where each frame is ``class-with-dashes-method-line``. Decoding reverses the frames to
root-first order and renders them in one of several frame styles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACE_PREFIX = "cpu.trace"

# Frame styles of decoded stacks.
NAME_LINE = "name_line"      # x.App.main:0007
LINE_NAME = "line_name"      # 0007:x.App.main
NAME_ONLY = "name"           # x.App.main
DOTTED = "dotted"            # x.App.main.7 (the raw frame with dashes turned to dots)
STYLES = (NAME_LINE, LINE_NAME, NAME_ONLY, DOTTED)


def encode_frame(frame: Column) -> Column:
    """``class-with-dashes-method-line`` of one ``struct(class_name, method, line)``."""
    return F.concat_ws(
        "-",
        F.translate(F.coalesce(frame["class_name"], F.lit("null")), ".", "-"),
        F.coalesce(frame["method"], F.lit("null")),
        F.coalesce(frame["line"].cast("string"), F.lit("null")),
    )


def encode_trace(frames: Column, prefix: str = TRACE_PREFIX) -> Column:
    """Metric name of a leaf-first stack; an empty stack gives just the prefix."""
    parts = F.transform(F.coalesce(frames, F.array()), encode_frame)
    return F.when(F.size(parts) == 0, F.lit(prefix)).otherwise(
        F.concat(F.lit(prefix + "."), F.array_join(parts, "."))
    )


def trace_parts(metric: Column, prefix: str = TRACE_PREFIX + ".") -> Column:
    """Root-first raw frames of a trace metric name."""
    return F.reverse(F.split(F.replace(metric, F.lit(prefix), F.lit("")), "\\.", -1))


def _name_line(part: Column, style: str) -> Column:
    has_dash = F.instr(part, "-") > 0
    name = F.when(has_dash, F.regexp_extract(part, "^(.*)-[^-]*$", 1)).otherwise(part)
    name = F.regexp_replace(name, "-$", "")
    line = F.when(has_dash, F.substring_index(part, "-", -1)).otherwise(F.lit(""))
    padded = F.when(F.length(line) < 4, F.lpad(line, 4, "0")).otherwise(line)
    if style == NAME_LINE:
        return F.concat(name, F.lit(":"), padded)
    if style == LINE_NAME:
        return F.concat(padded, F.lit(":"), name)
    return name


def plain_trace(metric: Column, prefix: str = TRACE_PREFIX + ".") -> Column:
    """Root-first stack ``frame,frame,...`` with plain line numbers, as in ``x.App.main:7``.

    The last ``-`` of a frame becomes ``:``, every other one ``.``; a frame without ``-`` is all line.
    """
    frames = F.transform(trace_parts(metric, prefix), lambda p: F.regexp_replace(p, r"(?s)\A(?:(.*)-)?([^-]*)\z", "$1:$2"))
    return F.replace(F.array_join(frames, ","), F.lit("-"), F.lit("."))


def decode_trace(metric: Column, style: str = NAME_LINE, prefix: str = TRACE_PREFIX + ".") -> Column:
    """Root-first folded stack ``frame;frame;...`` of a trace metric name.

    In the line styles each frame is split at its last ``-`` into name and line; a name
    left ending in ``-`` loses it (so the sign of a negative line is dropped) and the line
    is left-padded with zeros to 4 characters. Finally every ``-`` becomes ``.``.
    """
    if style not in STYLES:
        raise ValueError(f"unknown frame style {style!r}; use one of {STYLES}")
    parts = trace_parts(metric, prefix)
    if style != DOTTED:
        parts = F.transform(parts, lambda p: _name_line(p, style))
    return F.replace(F.array_join(parts, ";"), F.lit("-"), F.lit("."))
