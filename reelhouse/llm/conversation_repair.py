"""Repairs conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Each turn can be kept, given to
the other speaker or deleted, and an empty turn can be inserted anywhere.  These
edits form a lattice of turns read so far and last speaker.  The cheapest way
through is searched from both ends at once.

Only one letter per turn is needed to choose the edits.  Texts are read once
more, in order, to carry them out, and no conversation's text is ever held whole.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelhouse.llm.text_arrays import text_slices

KEEP, REROLE, DELETE, INSERT = "KRDI"
_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
_CUT_OFF = 1
#: Which speakers may follow the last one; "" is the beginning.  A sound conversation ends with one of _ENDS.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
#: Turns searched at once; longer conversations are put together from such pieces.
_PIECE = 512

_NOT_BLANK = r"[^\x20\x09-\x0D]"


def _edits(code: str, last: str) -> Iterator[tuple[str, int, bool, str]]:
    """The edits possible before or at a turn: letter, cost, whether the turn is used up, and the speaker after it."""
    for speaker in _NEXT[last]:
        if speaker in _ROLES:
            yield INSERT, _COST[INSERT], False, speaker
    if not code:
        return
    yield DELETE, _COST[DELETE], True, last
    if code.isalpha():
        cut_off = _CUT_OFF if code.isupper() else 0
        for speaker in _NEXT[last]:
            if speaker == code.lower():
                yield KEEP, _COST[KEEP] + cut_off, True, speaker
            elif speaker in _ROLES:
                yield REROLE, _COST[REROLE] + cut_off, True, speaker


@lru_cache(1 << 14)
def cheapest_edits(codes: str, first: str, end: str) -> tuple[float, str]:
    """Cost and letters of the cheapest edits that lead from speaker ``first`` to ``end`` over all of ``codes``.

    Of equally cheap ones the least letters count.  Two searches, from the
    beginning and from the end, go on until no path through an open node can be
    as cheap as the best crossing; all crossings of that cost are then compared.
    """

    def ahead(place: int, last: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        for letter, cost, used, speaker in _edits(codes[place : place + 1], last):
            yield letter, cost, (place + used, speaker)

    def back(place: int, last: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        for before in {place, max(place - 1, 0)}:
            for speaker in _NEXT:
                for letter, cost, node in ahead(before, speaker):
                    if node == (place, last):
                        yield letter, cost, (before, speaker)

    origins = [(0, first), (len(codes), end)]
    reached = [{origin: (0, "")} for origin in origins]
    # At equal cost, nodes nearer to the origin come first, since free edits always use up a turn.
    heaps = [[(0, 0, "", origin)] for origin in origins]
    done: list[set] = [set(), set()]
    best = 0 if origins[0] == origins[1] else math.inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, letters, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for letter, more, found in (back if side else ahead)(*node):
            label = (cost + more, letter + letters if side else letters + letter)
            if label < reached[side].get(found, (math.inf, "")):
                reached[side][found] = label
                heappush(heaps[side], (label[0], abs(found[0] - origins[side][0]), label[1], found))
                best = min(best, label[0] + reached[1 - side].get(found, (math.inf,))[0])
    crossings = reached[0].keys() & reached[1].keys()
    return min(
        ((reached[0][node][0] + reached[1][node][0], reached[0][node][1] + reached[1][node][1]) for node in crossings),
        default=(math.inf, ""),
    )


def plan_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound, the least letters of equally cheap ones.

    ``codes`` has a letter per turn: the role's initial (o for other roles), in
    upper case for texts cut off, or a digit for turns that must go.
    """
    if not codes:
        return 0, ""
    rest = dict.fromkeys(_ENDS, (0, ""))
    for start in reversed(range(0, len(codes), _PIECE)):
        piece, after, rest = codes[start : start + _PIECE], rest, {}
        for first in _NEXT if start else [""]:
            ways = [(cheapest_edits(piece, first, end), then) for end, then in after.items()]
            least = min(way[0] + then[0] for way, then in ways)
            if least < math.inf:
                rest[first] = least, min(way[1] + then[1] for way, then in ways if way[0] + then[0] == least)
    return rest[""]


def _text(name: str) -> Column:
    """Nulls count as one space."""
    return F.coalesce(name, F.lit(" "))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per ``conv_id``: faults, and cost and letters (``audit``) of the cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken by number, NULL
    first, and by role and text digest where numbers are equal.  Each turn's
    first fault counts: ``blank``, ``duplicate`` (role and text occurred
    earlier) or ``truncated`` (no full stop, exclamation or question mark at
    the end).  ``gaps`` are missing turn numbers and ``illegal`` neighbours
    whose speakers may not follow each other.

    Equal turns are counted before anything is gathered, and what is gathered
    per conversation holds no text.
    """
    text = _text("text")
    outline = turns.select(
        "conv_id",
        "turn",
        _text("role").alias("role"),
        F.sha2(text, 256).alias("digest"),
        (~text.rlike(_NOT_BLANK)).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
    )
    equal = outline.groupBy(*outline.columns).agg(F.count(F.lit(1)).alias("copies"))
    same_text = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fresh = ~F.col("blank") & (F.row_number().over(same_text) == 1)
    coded = equal.withColumn("speaker", speaker).withColumn("fresh", fresh).withColumn("gone", F.col("copies") - F.col("fresh").cast("int"))
    codes = F.concat(
        F.when(F.col("fresh") & F.col("open"), F.upper("speaker")).when(F.col("fresh"), F.col("speaker")).otherwise(""),
        F.expr("repeat(translate(speaker, 'suao', '1230'), cast(gone as int))"),
    )
    gathered = coded.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("gone")).otherwise(0)).alias("duplicate"),
        F.count_if(F.col("fresh") & F.col("open")).alias("truncated"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", codes.alias("codes")))).alias("turns"),
    )

    @F.pandas_udf("illegal bigint, cost bigint, audit string")
    def repair(codes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(_illegal(text), *plan_edits(text)) for text in codes], columns=["illegal", "cost", "audit"])

    numbers = F.size(F.array_distinct(F.filter("turns.turn", lambda turn: turn.isNotNull())))
    planned = gathered.withColumn("repair", repair(F.array_join("turns.codes", "")))
    return planned.select("conv_id", (F.col("span") - numbers).cast("bigint").alias("gaps"), "blank", "duplicate", "truncated", "repair.*")


def _illegal(codes: str) -> int:
    speakers = codes.lower().translate(str.maketrans("1230", "suao"))
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(speakers, speakers[1:]))


def _in_order(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its turns in the order that the audit was made for."""
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", _text("role").alias("role"), _text("text").alias("text"))
    nothing = F.lit(None).cast("string")
    marks = plans.select("conv_id", "audit", F.lit(None).cast(turns.schema["turn"].dataType), nothing, nothing)
    order = [F.col("conv_id"), F.col("audit").isNull(), F.col("turn").asc_nulls_first(), F.col("role"), F.sha2("text", 256)]
    return rows.union(marks).repartition("conv_id").sortWithinPartitions(*order)


def _carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str | None]]:
    """Conversation, role and text of each repaired turn; a conversation begins with a row without a role."""
    conversation, letters, last, edit = None, iter(""), "", ""

    def inserted() -> Iterator[tuple[object, str, str]]:
        """Inserts turns up to the next letter of another kind, which is left in ``edit``."""
        nonlocal last, edit
        while (edit := next(letters, "")) == INSERT:
            last = _NEXT[last][-1]
            yield conversation, _ROLES[last], ""

    for part, _ in text_slices(batches, "text"):
        for key, audit, _, role, text in zip(*(column.to_pylist() for column in part.columns), strict=True):
            if audit is not None:
                yield from inserted()
                conversation, letters, last = key, iter(audit), ""
                yield key, None, None
                continue
            yield from inserted()
            if edit == KEEP:
                last = role[0]
                yield key, role, text
            elif edit == REROLE:
                last = _NEXT[last][-1]
                yield key, _ROLES[last], text
    yield from inserted()


def _mapped(turns: DataFrame, plans: DataFrame, schema: str, make_rows: Callable[[Iterator], Iterator[tuple]]) -> DataFrame:
    """Rows that ``make_rows`` makes of the repaired turns, sent on in batches of bounded size."""
    types = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(schema)])
    arrow = to_arrow_schema(types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in make_rows(_carry_out(batches)):
            held.append(dict(zip(arrow.names, row, strict=True)))
            size += 100 + len(row[-1])
            if size > 1 << 21:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    return _in_order(turns, plans).mapInArrow(run, types)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id, turn, role, text``, turns numbered from 0.

    ``plans`` is what :func:`plan_repairs` gives for the same turns.
    """

    def numbered(repaired: Iterator) -> Iterator[tuple]:
        number = 0
        for conversation, role, text in repaired:
            if role is None:
                number = 0
            else:
                yield conversation, number, role, text
                number += 1

    return _mapped(turns, plans, "turn bigint, role string, text string", numbered)


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Per ``conv_id``, the SHA-256 of its repaired turns as ``role:text`` lines (``repaired_sha256``)."""

    def hashed(repaired: Iterator) -> Iterator[tuple]:
        digest, current, between = None, None, b""
        for conversation, role, text in repaired:
            if role is None:
                if digest:
                    yield current, digest.hexdigest()
                digest, current, between = hashlib.sha256(), conversation, b""
            else:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        if digest:
            yield current, digest.hexdigest()

    return _mapped(turns, plans, "repaired_sha256 string", hashed)
