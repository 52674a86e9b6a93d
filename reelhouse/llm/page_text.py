"""The main text of web pages: blocks of the article, without what pages of a site share.

Markup tells most of a page's furniture: menus, headers, footers, forms, and
elements whose class or id names an advert, a notice or comments.  If the page
marks its article, that is the text.  If it doesn't, what is left is compared
with the page nearest by URL path on the same host: both pages' blocks are
aligned by their longest common subsequence, and blocks that both have are
template text and are deleted.  Marked articles keep such blocks, as they may
quote the same passage, and are not shuffled.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialise

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*>|[^>]*>)""", re.DOTALL
)
_RAW = set("script style textarea title noscript template iframe xmp".split())
_DROPPED = set("head nav header footer aside form button select option menu dialog svg canvas audio video object map".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_MAIN = ("article", "main")
_COMMENTS = set("comment comments disqus reply replies".split())
#: Names of classes, ids and roles that mark furniture, alone or with words that only say where or how it is shown.
_NOISE = _COMMENTS | set(
    "ad ads banner cookie cookies consent notice alert popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer masthead related share social toolbar pagination pager login search contentinfo complementary".split()
)
_STEMS = ("advert", "sponsor", "promo")
_PLACES = set(
    "area bar block body bottom box button buttons container content form group icons inner item items left link links list main meta panel posts "
    "primary right secondary section side signup site slot text thread title top unit widget wrap wrapper".split()
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?:[\s=/>]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_BLANK = re.compile(r"\s+")


@lru_cache(4096)
def _is_noise(attributes: str, only_comments: bool = False) -> bool:
    """Whether an element's class, id or role says that it is furniture: "share-box" does, "share-price" doesn't."""
    words = _COMMENTS if only_comments else _NOISE
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            parts = [part for part in re.split(r"[-_:\d]+", name) if part]
            noisy = [part in words or (not only_comments and part.startswith(_STEMS)) for part in parts]
            if parts and (noisy[-1] or (noisy[0] and all(n or part in _PLACES for n, part in zip(noisy, parts, strict=True)))):
                return True
            if not only_comments and parts in (["site", "header"], ["page", "header"]):
                return True
    return False


@dataclass
class Blocks:
    """A page's text blocks in order; ``marked`` if they are those of a marked article."""

    texts: list[str]
    marked: bool


def page_blocks(page: str) -> Blocks:
    """The blocks of a page's content, references decoded and white space made single."""
    blocks: list[str] = []
    article: list[str] = []
    parts: list[str] = []
    open_elements: list[str] = []
    left_out: int | None = None  # how many elements are open around the one that is left out

    def close() -> None:
        text = _BLANK.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            (article if any(name in _MAIN for name in open_elements) else blocks).append(text)

    at = 0
    while match := _TOKEN.search(page, at):
        if left_out is None:
            parts.append(page[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if left_out is None and name in ("br", "img"):
                parts.append(" ")
            elif match[1] or not (_is_noise(match[3]) or _HIDDEN.search(match[3])):
                if not (match[1] and name in open_elements):
                    continue
            if name in _VOID:
                continue
        elif left_out is None:
            close()
        if match[1]:
            if name in open_elements:
                del open_elements[len(open_elements) - 1 - open_elements[::-1].index(name) :]
                if left_out is not None and len(open_elements) <= left_out:
                    left_out = None
            continue
        if name in _VOID or match[3].endswith("/>"):
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if open_elements and open_elements[-1] == "p" and name not in _INLINE:  # a new block ends a paragraph
            open_elements.pop()
            if left_out is not None and len(open_elements) <= left_out:
                left_out = None
        inside = any(element in _MAIN for element in open_elements)
        furniture = name in _DROPPED and not (name == "header" and inside)
        outermost = name in _MAIN and not inside  # readers' comments may be marked as articles too
        if left_out is None and name not in ("html", "body") and (furniture or _is_noise(match[3], outermost) or (not outermost and _HIDDEN.search(match[3]))):
            left_out = len(open_elements)
        open_elements.append(name)
    if left_out is None:
        parts.append(page[at:])
    close()
    return Blocks(article, True) if article else Blocks(blocks, False)


def without_shared(blocks: list[str], other: list[str]) -> list[str]:
    """``blocks`` without a longest common subsequence with ``other``."""
    common = set(blocks) & set(other)
    if not common:
        return blocks
    rows = [i for i, block in enumerate(blocks) if block in common]
    shared = {rows[i] for i in _aligned([blocks[i] for i in rows], [block for block in other if block in common])}
    return [block for i, block in enumerate(blocks) if i not in shared]


def _aligned(left: list[str], right: list[str]) -> list[int]:
    """Places of ``left`` that a longest common subsequence with ``right`` takes.

    A row of the usual table is one integer: bit j is 0 where the length grows at
    ``right[j]``.  Every k-th row is kept, k being the root of their number, and
    those between are made again on the way back, so long pages need little memory.
    """
    places: dict[str, int] = {}
    for j, block in enumerate(right):
        places[block] = places.get(block, 0) | 1 << j
    full = (1 << len(right)) - 1

    def next_row(row: int, block: str) -> int:
        hits = row & places.get(block, 0)
        return ((row + hits) | (row - hits)) & full

    step = isqrt(len(left)) + 1
    kept = [full]
    for start in range(0, len(left), step):
        *_, last = accumulate(left[start : start + step], next_row, initial=kept[-1])
        kept.append(last)
    found, j = [], len(right) - 1
    for number in range(len(kept) - 2, -1, -1):
        rows = list(accumulate(left[number * step : (number + 1) * step], next_row, initial=kept[number]))
        i = len(rows) - 1
        while i and j >= 0:
            if rows[i] >> j & 1:
                j -= 1
            elif rows[i - 1] >> j & 1:
                found.append(number * step + i - 1)
                i, j = i - 1, j - 1
            else:
                i -= 1
    return found


def _same_path(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def own_blocks(row: dict, before: dict | None, after: dict | None) -> list[str]:
    """A page's blocks without those of the neighbour on its host that is nearest by path.

    Pages of the same path are one page under several urls and tell nothing.
    Where nothing would be left, the other neighbour decides; else all stays.
    """
    near = [other for other in (before, after) if other and other["host"] == row["host"] and other["path"] != row["path"]]
    for other in sorted(near, key=lambda other: -_same_path(other["path"], row["path"])):
        if left := without_shared(row["blocks"], other["blocks"]):
            return left
    return row["blocks"]


def _with_neighbours(rows: Iterator[dict]) -> Iterator[tuple[dict | None, dict, dict | None]]:
    before, row = None, next(rows, None)
    while row is not None:
        after = next(rows, None)
        yield before, row, after
        before, row = row, after


def _stream(batches: Iterator[pa.RecordBatch], change: Callable[[Iterator[dict]], Iterator[dict]], *fields: pa.Field) -> Iterator[pa.RecordBatch]:
    """What ``change`` makes of a partition's rows, a few at a time: their id, url and ``fields``."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("id"), pa.field("url", pa.string()), *fields])
    rows = (row for batch in chain([first], batches) for start in range(0, len(batch), 200) for row in batch.slice(start, 200).to_pylist())
    changed = change(rows)
    while part := list(islice(changed, 200)):
        yield pa.RecordBatch.from_pylist(part, schema)


def extract(pages: DataFrame, markup: str = "html", url: str = "url", identifier: str = "page_id") -> DataFrame:
    """One row per page: its id, url and ``text``, the blocks joined by newlines.

    Null and empty pages give an empty text.  Pages with a null or odd url count
    as one host.  Unmarked pages are put in the order of their urls and compared
    with their neighbours there.  Tasks take ranges of urls, so a host of any size
    is spread; the first and last page of each range are compared afterwards,
    and the text doesn't depend on the number of tasks.
    """
    spark = pages.sparkSession
    address = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z]+://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z]+://([^/?#]*)([^?#]*)", 2)
    rows = pages.select(F.col(identifier).alias("id"), F.col(url).alias("url"), F.lower(address).alias("host"), path.alias("path"), F.col(markup).alias("html"))
    id_type, keys = rows.schema["id"].dataType.simpleString(), ["host", "path", "url", "id"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [page_blocks(page or "") for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array([f.marked for f in found]), pa.array([f.texts for f in found], pa.list_(pa.string()))],
                    names=["id", "url", "host", "path", "marked", "blocks"],
                )

    parsed = materialise(spark, rows.mapInArrow(parse, f"id {id_type}, url string, host string, path string, marked boolean, blocks array<string>"), "page-blocks")
    in_order = [*keys, F.xxhash64("blocks")]
    ordered = parsed.where("not marked").drop("marked").repartitionByRange(*keys).sortWithinPartitions(*in_order)
    blocks_field = pa.field("blocks", pa.list_(pa.string()))
    neighbour = pa.struct([("host", pa.string()), ("path", pa.string()), blocks_field])

    def settle(pages: Iterator[dict]) -> Iterator[dict]:
        """Settles all but a range's first and last page, which keep their neighbour within the range."""
        for before, row, after in _with_neighbours(pages):
            end = before is None or after is None
            blocks = row["blocks"] if end else own_blocks(row, before, after)
            yield row | {"blocks": blocks, "first": before is None, "last": after is None, "inner": (before or after) if end else None}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [pa.field(name, pa.string()) for name in ("host", "path")]
        return _stream(batches, settle, *texts, blocks_field, pa.field("first", pa.bool_()), pa.field("last", pa.bool_()), pa.field("inner", neighbour))

    schema = f"id {id_type}, url string, host string, path string, blocks array<string>, first boolean, last boolean, inner struct<host: string, path: string, blocks: array<string>>"
    compared = materialise(spark, ordered.mapInArrow(compare, schema), "page-ranges")

    def settle_ends(pages: Iterator[dict]) -> Iterator[dict]:
        for before, row, after in _with_neighbours(pages):
            yield row | {"blocks": own_blocks(row, before if row["first"] else row["inner"], after if row["last"] else row["inner"])}

    # Two pages per range pass through one task, as a stream.
    ends = compared.where("first or last").repartition(1).sortWithinPartitions(*keys, F.col("last"))
    joined = ends.mapInArrow(lambda batches: _stream(batches, settle_ends, blocks_field), f"id {id_type}, url string, blocks array<string>")
    columns = ["id", "url", "blocks"]
    result = parsed.where("marked").select(*columns).union(compared.where("not first and not last").select(*columns)).union(joined)
    return result.select(F.col("id").alias(identifier), F.col("url").alias(url), F.array_join("blocks", "\n").alias("text"))
