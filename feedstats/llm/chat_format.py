r"""Chat conversations as training text that parses back to the same turns.

Format of a turn::

    ### role:
    text
    </turn>

Inside a role or text, the control strings ``</turn>`` and ``###`` (three or more signs) are
written with a backslash before them; reading removes that one backslash. A turn is first
written as it is and parsed; only where the parser does not give back the same role and text
are its control strings escaped. So ordinary texts stay as they are, backslashes included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(#{3,}|</turn>)"
OPEN_CONTROL = r"(?<![\\#])(?:###|</turn>)"
END = "\n</turn>\n"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def _role_line(role: Column) -> Column:
    """A role without line feeds."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit(":\n"), text, F.lit(END))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted text: array of struct(role, text).

    Between two control strings that are not escaped lies either a turn or a line feed.
    """
    pieces = F.split(formatted, OPEN_CONTROL, -1)
    turns = F.filter(pieces, lambda piece, i: i % 2 == 1)
    return F.transform(
        turns,
        lambda piece: F.struct(
            _role(_unescaped(F.regexp_extract(piece, r"\A ([^\n]*):\n", 1))).alias("role"),
            _unescaped(F.regexp_extract(piece, r"(?s)\A [^\n]*:\n(.*)\n\z", 1)).alias("text"),
        ),
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss.

    loss marks the assistant's texts, on which a model is trained: array of struct(turn, start,
    length), counted in code points from the beginning of that turn. Rows are ordered by turn,
    then role and text; null roles and texts are empty, rows without conversation form one.
    Repeated rows stay. A conversation is one value, so it has to fit one executor.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "line", _role_line(F.col("role"))
    )
    raw = _rendered(F.col("line"), F.col("text"))
    same = parse_chat(raw) == F.array(F.struct("role", "text"))
    written = plain.withColumn("same", same).select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "text",
            F.when(F.col("same"), F.col("line")).otherwise(_escaped(F.col("line"))).alias("line"),
            F.when(F.col("same"), F.col("text")).otherwise(_escaped(F.col("text"))).alias("body"),
        ).alias("row"),
    )
    chats = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    spans = F.transform(
        "rows",
        lambda row, i: F.struct(
            i.alias("turn"),
            (F.length(row["line"]) + len("### :\n")).alias("start"),
            F.length(row["body"]).alias("length"),
            (row["role"] == "assistant").alias("trained"),
        ),
    )
    return chats.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda row: _rendered(row["line"], row["body"])), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: s.dropFields("trained")).alias("loss"),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """What reading the formatted texts back gives, as counts and digests.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars,
    loss_sha256 (the texts under the loss mask, without escapes), formatted_chars.
    """
    written_turns = F.split("formatted", "(?<=\n</turn>\n)", -1)
    read = chats.select(
        "conv_id", "formatted", "loss", parse_chat(F.col("formatted")).alias("turns"), written_turns.alias("written")
    )
    trained = F.transform(
        "loss",
        lambda s: _unescaped(F.substring(F.get("written", s["turn"]), s["start"] + 1, s["length"])),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.withColumn("trained", F.array_join(trained, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
