"""Extract the article from a web page, by two passes of block rules after jusText (Pomikálek, 2011).

The first pass judges each block alone. Many links make it bad, and length with many stop words makes it good. Short
blocks, and longer ones that are only somewhat like prose, stay undecided. The second pass gives each of those the
label of its nearest decided neighbour: nearest in the tree of elements, and among equals in page order. A heading
also stays if the block after it does.

Reader comments and cookie notices are prose too, so between the passes the page is narrowed to one story. What the
markup or a heading names as furniture is set aside, and the story is the marked article or else the division with the
most prose.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.corpus import text_of
from wardtally.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    MAIN,
    Block,
    Element,
    split_page,
)
from wardtally.llm.tasks import Batches, map_slices

GOOD = "good"
NEAR_GOOD = "near_good"
SHORT = "short"
NOT_PROSE = "not_prose"
BAD = "bad"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on
    or our she so that the their there they this to was we were when which who will with would you your
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich
    sie sind und von war werden wie wir wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont sur
    un une vous
    al como con del el las lo los más no o para pero por su sus una y""".split()
)

# Headings that open the readers' comments, in the same languages, with or without their number.
_DISCUSSION = re.compile(
    r"(\d+ )?((reader |user )?comments?|(leser)?kommentare?|commentaires?|comentarios?)( ?\(\d+\))? ?:?"
    r"|\d+ (comments?|repl(y|ies)|responses?)( (on|to) [\"“].*)?|leave a (comment|reply)",
    re.IGNORECASE,
)

_BLOCK = pa.struct(
    {
        "text": "str",
        "link_density": "f8",
        "stop_density": "f8",
        "label": "str",
        "is_main": "bool",
    }
)
_BLOCKS = "array<struct<text: string, link_density: double, stop_density: double, label: string, is_main: boolean>>"


@dataclass(frozen=True)
class BlockRules:
    """Limits on a block's characters, on the share of them in links, and on the share of stop words in its words."""

    short_length: int = 70
    long_length: int = 200
    few_links: float = 0.25
    many_links: float = 0.5
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block) -> tuple[float, float, str]:
        """A block's link density, its stop-word density and its label from the first pass."""
        words = block.text.lower().split()
        length = len(block.text)
        links = block.linked / length
        stops = sum(map(self.stop_words.__contains__, words)) / len(words)
        if links > self.many_links and block.tag != "h1":
            return links, stops, BAD
        if length < self.short_length:
            return links, stops, SHORT
        if (
            length >= self.long_length
            and stops >= self.many_stop_words
            and links <= self.few_links
        ):
            return links, stops, GOOD
        return links, stops, NEAR_GOOD if stops >= self.some_stop_words else NOT_PROSE


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Each row's `page_id` and `url`, the `text` of its main blocks joined by spaces, and its `n_chars`.

    A null or empty `html`, or one without an article, gives an empty text. Long pages and broken markup are read whole.
    Of two stories with equally much prose the first is taken. Ids and addresses are passed on as they are, repeated
    rows stay repeated, other columns are ignored, and an empty table gives an empty result. Nothing is shuffled.
    """
    text = F.array_join(
        F.filter("blocks", lambda block: block["is_main"])["text"], " "
    ).alias("text")
    extracted = label_blocks(pages, rules).select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def label_blocks(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Each row's `page_id`, `url` and `blocks`, with their measures, first `label` and final verdict `is_main`."""

    def label(slices: Batches) -> Batches:
        for rows in slices:
            blocks = [_labelled(html, rules) for html in rows["html"].to_pylist()]
            yield rows.select(["page_id", "url"]).append_column(
                "blocks", pa.array(blocks, pa.list_(_BLOCK))
            )

    rows = pages.select("page_id", "url", text_of(pages, "html").alias("html"))
    return map_slices(
        rows, label, f"{rows.drop('html').schema.toDDL()}, blocks {_BLOCKS}", "html"
    )


def _labelled(html: str, rules: BlockRules) -> list[tuple]:
    blocks, marked = split_page(html)
    judged = list(map(rules.judge, blocks))
    furniture = _furniture(blocks, marked, rules)
    labels = {at: label for at, (_, _, label) in enumerate(judged) if not furniture[at]}
    weights = [_weight(block, labels.get(at, BAD)) for at, block in enumerate(blocks)]
    main = set()
    if any(weights):
        story, is_marked = _story(blocks, marked, weights, labels)
        labels = {at: labels[at] for at in story if at in labels}
        # An article may be short, or in a language without stop words here. Its weightiest block is always good.
        labels[max(labels, key=weights.__getitem__)] = GOOD
        edge_depth = (
            -1 if is_marked else min((block.shared for block in blocks[1:]), default=0)
        )
        main = set(_good_after_inheriting(blocks, labels, edge_depth))
    return [
        (block.text, *verdict, at in main)
        for at, (block, verdict) in enumerate(zip(blocks, judged))
    ]


def _weight(block: Block, label: str) -> int:
    """How strongly a block suggests that the story is where it stands."""
    return (
        len(block.text) * {GOOD: 4, NEAR_GOOD: 3, NOT_PROSE: 2, SHORT: 1, BAD: 0}[label]
    )


def _furniture(
    blocks: list[Block], marked: list[Element], rules: BlockRules
) -> list[bool]:
    """Whether each block is inside an element that is marked as furniture, or under a heading that opens comments.

    A mark on what wraps the page's main part, such as `with-sidebar` or a form around everything, does not count.
    Nor does a mark hide the headline inside an article.
    """
    text = [0, *accumulate(len(block.text) - block.linked for block in blocks)]
    headlines = [0, *accumulate(block.tag == "h1" for block in blocks)]
    main = next((element for element in marked if element.mark == MAIN), None)

    def is_wrapper(element: Element) -> bool:
        if (
            main
            and element.start <= main.start
            and main.stop <= element.stop
            and element.parent is not main
        ):
            return True
        held = text[element.stop] - text[element.start]
        is_central = headlines[element.stop] > headlines[
            element.start
        ] or element.stop - element.start == len(blocks)
        return is_central and held >= max(rules.long_length, text[-1] / 2)

    aside = _covered(
        [one for one in marked if one.mark == FURNITURE and not is_wrapper(one)],
        len(blocks),
    )
    aside = list(map(max, aside, _in_discussion(blocks, aside, rules)))
    free = [0, *accumulate(not hidden for hidden in aside)]
    articles = [
        one
        for one in marked
        if one.mark == ARTICLE and free[one.stop] > free[one.start]
    ]
    in_article = _covered(articles, len(blocks))
    return [
        hidden and not (inside and block.tag == "h1")
        for hidden, inside, block in zip(aside, in_article, blocks)
    ]


def _in_discussion(
    blocks: list[Block], aside: list[bool], rules: BlockRules
) -> Iterator[bool]:
    """Comments follow some text, and run from their heading to the end of its division or its next heading as high."""
    heading, follows_text = None, False
    for at, block in enumerate(blocks):
        is_heading = block.tag in HEADINGS
        if heading:
            is_outranked = (
                is_heading
                and block.container is heading.container
                and block.tag <= heading.tag
            )
            heading = None if is_outranked or at >= heading.container.stop else heading
        if (
            not heading
            and follows_text
            and is_heading
            and block.tag != "h1"
            and _DISCUSSION.fullmatch(block.text)
        ):
            heading = block
        follows_text = follows_text or (
            not aside[at] and len(block.text) - block.linked >= rules.short_length
        )
        yield heading is not None


def _covered(elements: list[Element], blocks: int) -> list[bool]:
    changes = Counter(element.start for element in elements)
    changes.subtract(element.stop for element in elements)
    return [depth > 0 for depth in accumulate(changes[at] for at in range(blocks))]


def _story(
    blocks: list[Block], marked: list[Element], weights: list[int], labels: dict
) -> tuple[range, bool]:
    """The blocks among which the article is, and whether the markup says so."""
    before = [0, *accumulate(weights)]
    for mark in (ARTICLE, MAIN):
        held = {
            one: before[one.stop] - before[one.start]
            for one in marked
            if one.mark == mark
        }
        if any(held.values()):
            story = max(held, key=held.get)
            return range(story.start, story.stop), True

    own, with_prose = Counter(), set()
    for at, label in labels.items():
        own[blocks[at].container] += weights[at]
        if label in (GOOD, NEAR_GOOD):
            with_prose.add((blocks[at].container, blocks[at].tag))
    core = max(own, key=own.get)
    # An article can go on in like divisions beside its core, and in paragraphs of the division around that.
    parts = [
        core,
        *(
            one
            for one, _ in with_prose
            if one.parent is core.parent and one.path == core.path
        ),
    ]
    while (core.parent, "p") in with_prose:
        parts.append(core := core.parent)
    start = min(part.start for part in parts)
    stop = max(part.stop for part in parts)
    while labels.get(start - 1, BAD) != BAD and blocks[start - 1].tag in HEADINGS:
        start -= 1
    return range(start, stop), False


def _good_after_inheriting(
    blocks: list[Block], labels: dict[int, str], edge_depth: int
) -> Iterator[int]:
    """The second pass. Beyond both ends of the story lies a bad block, which is met at `edge_depth`."""
    places = list(labels)
    depths = [
        min(block.shared for block in blocks[a + 1 : b + 1])
        for a, b in zip(places, places[1:])
    ]

    def nearness(wanted: str, places: list[int], depths: list[int]) -> Iterator[tuple]:
        """How near each block is to the last one with a label: by depth of meeting, same tag, and steps."""
        depth = edge_depth if wanted == BAD else -2
        tag = None
        steps = 0
        for at, met in zip(places, [depth, *depths]):
            depth, steps = min(depth, met), steps + 1
            yield depth, tag == blocks[at].tag, -steps
            if labels[at] == wanted:
                depth = float("inf")
                tag = blocks[at].tag
                steps = 0

    def both_ways(wanted: str) -> Iterator[tuple]:
        backwards = list(nearness(wanted, places[::-1], depths[::-1]))
        return map(max, nearness(wanted, places, depths), reversed(backwards))

    is_good = False
    for at, to_good, to_bad in reversed(
        list(zip(places, both_ways(GOOD), both_ways(BAD)))
    ):
        heads_good_text = is_good and blocks[at].tag in HEADINGS
        inherited = (
            to_good > to_bad
            or (to_good == to_bad and labels[at] == NEAR_GOOD)
            or heads_good_text
        )
        if is_good := labels[at] == GOOD or (labels[at] != BAD and inherited):
            yield at
