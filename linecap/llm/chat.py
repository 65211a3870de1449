"""Chat formatting: typed message parts become one marked text per turn.

A message is plain text or a list of typed parts (text, image, audio,
document). A visitor flattens the parts in order: text is escaped, every other
part leaves a numbered placeholder, an attachment record with its reference, and
the number of tokens the placeholder will expand to. Turns are marked as
``<|role|>``, newline, content, ``<|end|>``, newline. Control strings inside texts
are escaped with a backslash after their first character, which ``unescaped``
takes back, so no text can end its turn or open another.

Turns stay rows: a conversation of any length is never gathered in one value.

Edge cases: NULL or empty text is an empty part; a NULL role is an empty role; a
part of unknown type or without a type counts as text; repeated turns stay, in the order of
their text. ``formatted``, ``loss_start``, ``loss_end``, ``attachments`` and
``n_expanded`` replace input columns of those names; others pass through.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What must not appear raw inside a text: this template's marks and those of
#: common chat templates. The first character is matched apart.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)")

#: Tokens of a placeholder: one per image tile of 28 x 28 pixels, 25 per second
#: of sound, 600 per document page.
TILE, PER_SECOND, PER_PAGE = 28, 25, 600

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def text_parts(text: Column) -> Column:
    """A plain text as a message of one part."""
    rest = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *rest))


def _visited(part: Column) -> tuple[Column, Column]:
    """Whether a part is an attachment, and the tokens it expands to."""
    kind = part["type"]
    tiles = F.ceil(part["width"] / TILE) * F.ceil(part["height"] / TILE)
    tokens = F.when(kind == "image", tiles).when(kind == "audio", F.ceil(part["seconds"] * PER_SECOND)).when(kind == "document", part["pages"] * PER_PAGE)
    return F.coalesce(kind.isin("image", "audio", "document"), F.lit(False)), F.coalesce(tokens, F.lit(1)).cast("long")


def format_turns(messages: DataFrame, parts: str = "parts", role: str = "role") -> DataFrame:
    """One marked text per message, with its attachments and loss span.

    The loss span ``[loss_start, loss_end)`` in code points covers the content of
    assistant turns alone and is empty for others.
    """
    attached = F.filter(parts, lambda p: _visited(p)[0])
    attachments = F.transform(attached, lambda p, i: F.struct(i.alias("number"), p["type"].alias("type"), p["ref"].alias("ref"), _visited(p)[1].alias("n_tokens")))
    flat = F.aggregate(
        parts,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("n")),
        lambda a, p: F.when(
            _visited(p)[0], F.struct(F.concat(a["text"], F.lit("<|"), p["type"], F.lit(":"), a["n"].cast("string"), F.lit("|>")).alias("text"), (a["n"] + 1).alias("n"))
        ).otherwise(F.struct(F.concat(a["text"], escaped(F.coalesce(p["text"], F.lit("")))).alias("text"), a["n"].alias("n"))),
        lambda a: a["text"],
    )
    name = F.replace(F.replace(F.coalesce(F.col(role), F.lit("")), F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))
    df = messages.withColumns({"_head": F.concat(F.lit("<|"), name, F.lit("|>\n")), "_body": F.coalesce(flat, F.lit("")), "attachments": F.coalesce(attachments, F.array())})
    start = F.length("_head")
    return df.withColumns(
        {
            "formatted": F.concat("_head", "_body", F.lit("<|end|>\n")),
            "loss_start": start,
            "loss_end": start + F.when(F.col(role) == "assistant", F.length("_body")).otherwise(0),
            "n_expanded": F.aggregate("attachments", F.lit(0).cast("long"), lambda a, x: a + x["n_tokens"]),
        }
    ).drop("_head", "_body")


_TURN = re.compile(r"<\|([^|]*)\|>\n(.*)<\|end\|>\n", re.S)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of one marked turn."""
    role, body = _TURN.fullmatch(formatted).groups()
    return role.replace("%7C", "|").replace("%25", "%"), unescaped(body)


def conversation_digests(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Read formatted turns back and digest each conversation in turn order.

    Turns are dealt by conversation, sorted, and hashed as they pass, so memory does
    not grow with the length of a conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None

        def row():
            n, all_text, loss, n_loss, chars = state
            return {key: at[0], "n_turns": n, "turns_sha256": all_text.hexdigest(), "loss_chars": n_loss, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        for batch in batches:
            out = []
            for x in batch.to_pylist():
                if at != (x[key],):
                    out += [row()] if at else []
                    at, state = (x[key],), [0, hashlib.sha256(), hashlib.sha256(), 0, 0]
                role, text = read_turn(x["formatted"])
                learned = unescaped(x["formatted"][x["loss_start"] : x["loss_end"]])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2].update(learned.encode())
                state[3] += len(learned)
                state[4] += len(x["formatted"])
            yield pa.RecordBatch.from_pylist(out, schema)
        if at:
            yield pa.RecordBatch.from_pylist([row()], schema)

    kind = turns.schema[key].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([(key, to_arrow_type(kind)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    df = turns.select(key, order, "formatted", "loss_start", "loss_end").repartition(key).sortWithinPartitions(key, order, "formatted")
    return df.mapInArrow(run, f"{key} {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
