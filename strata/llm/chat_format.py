r"""Chat transcripts as training text with a loss mask, and back again.

A conversation becomes one string. Adjacent turns of one role share a header,
and each turn stays marked inside it::

    ### user: <turn>Hello</turn><turn>Anyone there?</turn>
    ### assistant: <turn>Yes.</turn>

Control strings inside roles and texts are escaped (``\s`` for a backslash,
``\h`` for ``###``, ``\b`` and ``\e`` for the turn marks), so the string reads
back to exactly the turns it was made of. ``loss_spans`` lists the parts a
model is trained to predict: the texts of the trained role, as code-point
offsets [start, end) into the string.

Turns are ordered by turn number (null first), then role and text; repeated
rows stay. Null roles and texts count as empty. Rows with a null
conversation id form one conversation. The result holds one row per
conversation, so a conversation must fit in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import bind, text_or_empty

HEADER, OPEN, CLOSE = "### ", "<turn>", "</turn>"

# The backslash comes first: every backslash left afterwards starts a code.
ESCAPES = (("\\", "\\s"), ("###", "\\h"), (OPEN, "\\b"), (CLOSE, "\\e"))


def escape(text: Column) -> Column:
    out = text_or_empty(text)
    for plain, code in ESCAPES:
        out = F.replace(out, F.lit(plain), F.lit(code))
    return out


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _merge_roles(turns: Column) -> Column:
    """Turns as blocks, one array of turns per run of equal roles."""

    def opens(i: Column) -> Column:
        return (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"])

    def cut(starts: Column) -> Column:
        def block(start: Column, k: Column) -> Column:
            end = F.coalesce(F.get(starts, k + 1), F.size(turns))
            return F.slice(turns, start + 1, end - start)

        return F.transform(starts, block)

    return bind(F.filter(F.sequence(F.lit(0), F.size(turns) - 1), opens), cut)


def _pieces(blocks: Column, trained_role: str) -> Column:
    """The output in order, as pieces marked with whether they are trained on."""

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    no = F.lit(False)

    def of_block(block: Column) -> Column:
        def of_turn(turn: Column) -> Column:
            trained = turn["role"] == F.lit(trained_role)
            return F.array(piece(F.lit(OPEN), no), piece(turn["text"], trained), piece(F.lit(CLOSE), no))

        return F.concat(
            F.array(piece(F.concat(F.lit(HEADER), F.get(block, 0)["role"], F.lit(": ")), no)),
            F.flatten(F.transform(block, of_turn)),
            F.array(piece(F.lit("\n"), no)),
        )

    return F.flatten(F.transform(blocks, of_block))


def _running_totals(numbers: Column) -> Column:
    """The sum of the numbers up to each place.

    Every step doubles how many numbers a sum covers, so the work grows with
    the array, not with its square as if sums were appended one by one.
    """

    def double(sums: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(sums, lambda total, i: total + F.coalesce(F.get(sums, i - back), F.lit(0)))

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int")), numbers, double)


def _spans(pieces: Column) -> Column:
    def spans(ends: Column) -> Column:
        trained = F.filter(F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: F.get(pieces, i)["trained"])
        return F.transform(
            trained, lambda i: F.struct((F.get(ends, i) - F.length(F.get(pieces, i)["text"])).alias("start"), F.get(ends, i).alias("end"))
        )

    return bind(_running_totals(F.transform(pieces, lambda p: F.length(p["text"]))), spans)


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, text, loss_spans.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored.
    """
    turn = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    return (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", _pieces(_merge_roles(F.col("turns")), trained_role).alias("pieces"))
        .select("conv_id", F.array_join("pieces.text", "").alias("text"), _spans(F.col("pieces")).alias("loss_spans"))
    )


def read_turns(text: Column) -> Column:
    """The (role, text) turns a formatted string was made of."""

    def of_block(block: Column) -> Column:
        header = F.substring_index(block, OPEN, 1)
        role = unescape(F.left(header, F.length(header) - 2))
        closed = F.split(block, CLOSE, -1)
        return F.transform(
            F.slice(closed, 1, F.size(closed) - 1),
            lambda t: F.struct(role.alias("role"), unescape(F.substring_index(t, OPEN, -1)).alias("text")),
        )

    blocks = F.split(text, HEADER, -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), of_block))


def read_loss_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    # Four bytes per code point, so that a span is found without reading up to it.
    # The leading letter keeps a byte order mark from being taken as one.
    letter = F.encode(F.lit("x"), "UTF-32")

    def parts(wide: Column) -> Column:
        def part(s: Column) -> Column:
            inside = F.substring(wide, 4 * s["start"] + 1, 4 * (s["end"] - s["start"]))
            return F.substring(F.decode(F.concat(letter, inside), "UTF-32"), 2, s["end"] - s["start"])

        return F.transform(loss_spans, part)

    return unescape(F.array_join(bind(F.encode(text, "UTF-32"), parts), ""))
