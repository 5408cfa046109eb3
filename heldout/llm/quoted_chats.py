"""Conversations in reply order, rebuilt from the passages that messages quote.

Quoted lines start with one ``>`` per level.  Every paragraph, line and sentence
is normalised and hashed with its level, so that a quote may be any part of a
message.  A message replies to the earlier message of its conversation that
first wrote what it quotes at level one; deeper levels decide where that one is
not known.  Messages are then ordered by their chain of replies and written
without their quotes.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.sizes import broadcast_if_small
from heldout.sources.tables import new_run_dir, read_table, save_table

QUOTE = re.compile(r"^(?:[ \t]*>)+")
QUOTED_LINE = r"(?:^|\n)[ \t]*>"
INTRODUCTION = re.compile(r"^.{0,200}(wrote|writes|schrieb|escribió|a écrit)\s*:\s*$")
SENTENCE_END = re.compile(r"(?:(?<=[.!?…])|(?<=[.!?…][\"'”’»)\]])) |(?<=[。！？])")
WORD = re.compile(r"[^\W\d_]{2}")


def passages_of(lines: list[str]) -> Iterator[str]:
    """A paragraph given as normalised lines: as a whole, by line and by sentence.

    Lines and sentences without a word, such as a bracket, say nothing about
    where they come from and are left out.
    """
    whole = " ".join(lines)
    yield whole
    yield from filter(WORD.search, (*lines, *(s.strip() for s in SENTENCE_END.split(whole))))


def passage_hash(words: str) -> int:
    return int.from_bytes(blake2b(words.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def split_lines(text: str, known: Container[int] | None = None) -> tuple[str, dict[int, list[list[str]]]]:
    """A message without its quotes, and the paragraphs of every quote level as normalised lines, 0 being its own.

    With ``known``, only quoted paragraphs with a passage of these hashes are
    taken out; a message that has none stays as it is written.
    """
    own, paragraphs, level, current, written = [], {}, 0, [], []
    removed = False

    def close():
        nonlocal removed
        lines = [words for line in current if (words := " ".join(line.split()).casefold())]
        if lines:
            paragraphs.setdefault(level, []).append(lines)
        if level and (known is None or any(passage_hash(p) in known for p in passages_of(lines) if lines)):
            removed = True
            if own and INTRODUCTION.match(own[-1]):
                own.pop()
        else:
            own.extend(written)
        current.clear()
        written.clear()

    for line in text.split("\n"):
        mark = QUOTE.match(line)
        depth = mark[0].count(">") if mark else 0
        content = line[mark.end() :] if mark else line
        if depth != level or not content.strip():
            close()
            # "... wrote:" is not a passage of the message
            if depth > level and paragraphs.get(0) and INTRODUCTION.match(paragraphs[0][-1][-1]):
                paragraphs[0][-1].pop()
                paragraphs[0] = [lines for lines in paragraphs[0] if lines]
            level = depth
        current.append(content)
        written.append(line)
    close()
    return "\n".join(own).strip() if removed else text, {k: v for k, v in paragraphs.items() if v}


def split_quotes(text: str) -> tuple[str, dict[int, list[str]]]:
    """A message without its quotes, and the normalised paragraphs of every quote level, 0 being its own."""
    own, paragraphs = split_lines(text)
    return own, {level: [" ".join(lines) for lines in found] for level, found in paragraphs.items()}


def passages(text: str) -> set[tuple[int, str]]:
    """Every paragraph, line and sentence of a message with its quote level."""
    return {(level, part) for level, paragraphs in split_lines(text)[1].items() for lines in paragraphs for part in passages_of(lines)}


def typed_messages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` in the types that the parsers read."""
    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))


def without_quotes(messages: DataFrame) -> DataFrame:
    """``messages`` with ``content`` instead of ``text`` and ``known``: the text without the quoted passages in ``known``."""
    kept = [c for c in messages.columns if c not in ("text", "known")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("known").to_pylist())
            content = pa.array([split_lines(text, set(known))[0] if text and known else text or "" for text, known in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), content], names=[*kept, "content"])

    return messages.mapInArrow(parse, messages.select(*kept, F.lit("").alias("content")).schema)


def hashed_passages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, level, passage``: the hashes of what every message writes (level 0) and quotes."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, turn, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "text")), strict=True):
                found = [(level, passage_hash(words)) for level, words in passages(text or "")]
                columns = [[conv] * len(found), [turn] * len(found), [f[0] for f in found], [f[1] for f in found]]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["conv_id", "turn", "level", "passage"])

    return messages.select("conv_id", "turn", "text").mapInArrow(parse, "conv_id long, turn long, level long, passage long")


def reply_links(found: DataFrame, run_dir: str) -> DataFrame:
    """``conv_id, turn, reply_to`` for messages that quote an earlier one, from a saved table of `hashed_passages`.

    A passage belongs to the first message of the conversation that wrote it,
    so frequent passages are reduced before they are joined.  Of several quoted
    messages the latest is the one replied to.

    What a message quotes at level ``n`` stood at level ``n - 1`` in the message
    it answers.  Where level one has no known source, the deeper levels show
    the nearest message up the chain of replies that is known.
    """
    quotes = found.where("level > 0").select("conv_id", "turn", "passage", F.col("level").alias("depth")).distinct()
    first = found.groupBy("conv_id", "passage", "level").agg(F.min("turn").alias("source"))
    sources = lambda quoted, held: quoted.join(held, ["conv_id", "passage"]).where("source < turn AND level < depth").groupBy("conv_id", "turn")
    direct = save_table(sources(quotes.where("depth = 1"), first.where("level = 0")).agg(F.max("source").alias("reply_to")), f"{run_dir}/direct")
    others = quotes.where("depth > 1").join(direct, ["conv_id", "turn"], "left_anti")
    nearest = F.max(F.struct(F.col("level") - F.col("depth"), F.col("source").alias("source")))
    return direct.unionByName(sources(others, first).agg(nearest["source"].alias("reply_to")))


def known_quotes(found: DataFrame) -> DataFrame:
    """``conv_id, turn, known``: the hashes that a message quotes from earlier ones; a message's own are few."""
    first = found.groupBy("conv_id", "passage").agg(F.min("turn").alias("source"))
    quoted = found.where("level > 0").select("conv_id", "turn", "passage").distinct().join(first, ["conv_id", "passage"])
    return quoted.where("source < turn").groupBy("conv_id", "turn").agg(F.collect_set("passage").alias("known"))


def reply_paths(links: DataFrame, run_dir: str) -> DataFrame:
    """``conv_id, turn, place``: the turns from the start of a reply chain to the message.

    Every step doubles the part of the chain that is known.
    """
    paths = save_table(links.select("conv_id", "turn", "reply_to", F.array("turn").alias("place"), F.col("reply_to").alias("above")), f"{run_dir}/paths-0")
    step = 0
    while paths.where("above IS NOT NULL").limit(1).count():
        step += 1
        upper = paths.select("conv_id", F.col("turn").alias("above"), F.col("place").alias("upper_place"), F.col("above").alias("next"))
        known = F.coalesce("upper_place", F.when(F.col("above").isNotNull(), F.array("above")), F.array().cast("array<long>"))
        paths = save_table(
            paths.join(upper, ["conv_id", "above"], "left")
            .select("conv_id", "turn", "reply_to", F.concat(known, "place").alias("place"), F.col("next").alias("above")),
            f"{run_dir}/paths-{step}",
        )
    return paths.drop("above")


def order_by_replies(messages: DataFrame, template: str = "<|%s|>\n%s\n") -> DataFrame:
    """Every row of ``messages(conv_id, turn, role, text)`` in its place among the replies.

    Returns ``conv_id, place, turn, reply_to, role, content, chat``.  Sorting a
    conversation by ``place`` puts every reply below the message it answers.
    ``content`` lacks the passages quoted from earlier messages; other lines
    that look like quotes, such as program output, stay.  ``chat`` is it in the chat template, with the
    role.  A message without a known quote starts a chain.  Null texts are
    empty, a null role is ``user``, and rows with a null conversation or turn
    link to nothing.  Repeated rows stay and share their place.
    """
    run_dir = new_run_dir(messages.sparkSession, "quoted-chats")
    messages = typed_messages(messages)
    # only conversations with a quote have replies to find
    quoting = save_table(messages.where(F.regexp_like("text", F.lit(QUOTED_LINE))).select("conv_id").distinct(), f"{run_dir}/quoting")
    found = save_table(hashed_passages(messages.join(broadcast_if_small(quoting), "conv_id", "left_semi")), f"{run_dir}/passages")
    paths = reply_paths(reply_links(found, run_dir), run_dir)
    replies = save_table(paths.join(known_quotes(found), ["conv_id", "turn"], "full"), f"{run_dir}/replies")
    return without_quotes(messages.join(replies, ["conv_id", "turn"], "left")).select(
        "conv_id", F.coalesce("place", F.array("turn")).alias("place"), "turn", "reply_to", "role", "content",
        F.format_string(template, F.coalesce("role", F.lit("user")), F.col("content")).alias("chat"),
    )


def conversation_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages of ``conversations`` without quotes, with their place in the order of replies."""
    return order_by_replies(read_table(spark, tables_dir, "conversations"))
