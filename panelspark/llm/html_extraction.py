"""Main text extraction by DOM tree scoring.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. The
article is the highest-scoring container after a link density penalty, plus any siblings that
continue it. A thread of comments or teasers is downweighted to score like a single entry,
regardless of its length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelspark.llm.corpus import nest_row, unnest_row
from panelspark.llm.page_tree import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Block,
    PageTree,
    Paragraph,
    names,
)
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The fraction of a paragraph's score added to its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_FACTOR, ARTICLE_BONUS = 2, 5
SIBLING_SHARE = 0.2
SIBLING_POINTS = 10
SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.75
ARTICLE_LINK_DENSITY = 0.6
# Some sites wrap the whole page in a form, which then holds more text than field labels would.
MAX_FORM_LENGTH = 500
LONGEST_LABEL = 60
LONGEST_NOTICE = 400
SHORTEST_THREAD = 3

_PROSE_TAGS = names(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table ul"
)
_MENU_CANDIDATE_TAGS = names("div dl ol section table ul")
_LANDMARK_TAGS = names("article h1 main")
_HEADER_NAV_TAGS = names("header menu nav")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments|kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|\d+ (comment|repl(y|ies)|responses?)",
    re.IGNORECASE,
)
# Common phrases in copyright, cookie and newsletter notices, in the same languages.
_LEGAL_NOTICE_PATTERN = re.compile(
    r"^(©|\(c\) \d{4}|copyright (©|\(c\)|\d{4}))"
    r"|all rights reserved|alle rechte vorbehalten|tous droits réservés|derechos reservados"
    r"|(we use|site uses|verwende[nt]|utilis(e|ons) des|utiliza(mos)?) cookies"
    r"|(subscribe to|sign up for) our newsletter",
    re.IGNORECASE,
)


class _BlockStats:
    """Each block's first paragraph and its paragraph, character and link character counts."""

    def __init__(self, blocks: list[Block], paragraphs: list[Paragraph]) -> None:
        self.paragraphs = Counter()
        self.chars = Counter()
        self.link_chars = Counter()
        self.first: dict[Block, Paragraph] = {}
        for paragraph in paragraphs:
            block = paragraph.block
            self._add(block, 1, len(paragraph.text), paragraph.link_chars)
            while block and block not in self.first:
                self.first[block] = paragraph
                block = block.parent
        for block in reversed(blocks[1:]):
            if block in self.chars:
                counts = (
                    self.paragraphs[block],
                    self.chars[block],
                    self.link_chars[block],
                )
                self._add(block.parent, *counts)

    def _add(self, block: Block, paragraphs: int, chars: int, link_chars: int) -> None:
        self.paragraphs[block] += paragraphs
        self.chars[block] += chars
        self.link_chars[block] += link_chars

    def link_density(self, block: Block) -> float:
        return self.link_chars[block] / max(self.chars[block], 1)


def _find_boilerplate(
    page: PageTree, stats: _BlockStats, wrappers: Container[Block] = ()
) -> set[Block]:
    """Return boilerplate blocks such as menus, adverts and comments, excluding article wrappers."""
    landmarks = defaultdict(set)
    for block in reversed(page.blocks):
        if block.tag in _LANDMARK_TAGS:
            landmarks[block].add(block.tag)
        if block in landmarks:
            landmarks[block.parent] |= landmarks[block]

    def wraps_article(block: Block) -> bool:
        landmark_tags = landmarks[block]
        page_chars = stats.chars[page.blocks[0]]
        has_most_text = (
            block.tag not in BOILERPLATE_TAGS and 2 * stats.chars[block] > page_chars
        )
        has_headline = "h1" in landmark_tags and (
            block.parent.is_article or "article" in landmark_tags or has_most_text
        )
        return "main" in landmark_tags or has_headline or block in wrappers

    def is_comment_section(block: Block) -> bool:
        first = stats.first.get(block)
        has_heading = (
            first and first.block.tag in HEADING_TAGS and first.block.parent is block
        )
        return bool(has_heading and _COMMENTS_HEADING.fullmatch(first.text))

    boilerplate = set()
    for block in page.blocks[1:]:
        is_boilerplate = (
            block.is_furniture or is_comment_section(block)
        ) and not wraps_article(block)
        if is_boilerplate or block.parent in boilerplate:
            boilerplate.add(block)
    return boilerplate


def _find_ancestors(blocks: list[Block]) -> set[Block]:
    ancestors = set()
    for block in blocks:
        while (block := block.parent) and block not in ancestors:
            ancestors.add(block)
    return ancestors


def _remove_boilerplate(page: PageTree) -> list[Paragraph]:
    """Return the paragraphs outside boilerplate blocks.

    If only short labels remain, the article may be inside a block misclassified as boilerplate: a
    long form, a layout wrapper named after the sidebar or menu it contains, or an unclosed menu.
    """
    stats = _BlockStats(page.blocks, page.paragraphs)
    boilerplate = _find_boilerplate(page, stats)
    remaining = [
        paragraph for paragraph in page.paragraphs if paragraph.block not in boilerplate
    ]
    article_blocks = [
        block for block in stats.first if block.is_article or block.tag == "h1"
    ]
    has_prose = any(
        len(text) - link_chars > LONGEST_LABEL for _, text, link_chars in remaining
    )
    if has_prose or not boilerplate.issuperset(article_blocks):
        return remaining
    forms = {
        b for b in page.blocks if b.tag == "form" and stats.chars[b] > MAX_FORM_LENGTH
    }
    layouts = {b.parent for b in page.blocks if b.is_furniture and b.parent.is_layout}
    unclosed = {
        b
        for b in _find_ancestors(article_blocks)
        if b.tag in _HEADER_NAV_TAGS and not b.has_end_tag
    }
    boilerplate = _find_boilerplate(
        page, stats, forms | unclosed | {b for b in layouts if b.tag == "div"}
    )
    return [
        paragraph for paragraph in page.paragraphs if paragraph.block not in boilerplate
    ]


def _find_thread_entries(stats: _BlockStats) -> dict[Block, int]:
    """Map each thread entry to the number of entries in its thread.

    Entries are siblings with the same markup. Each is either an article without the page's headline
    or a block that starts with a label, such as the author's name.
    """
    sibling_groups = defaultdict(list)
    for block, (first_block, text, link_chars) in stats.first.items():
        has_label_markup = (
            first_block.tag in ("div", "li") or first_block.classes or link_chars
        )
        is_label = (
            has_label_markup
            and first_block.tag not in HEADING_TAGS
            and len(text) <= LONGEST_LABEL
        )
        has_byline = (
            block.tag in ("div", "li") and is_label and stats.paragraphs[block] > 1
        )
        if has_byline or block.tag == "article" and first_block.tag != "h1":
            sibling_groups[block.parent, block.tag, block.classes].append(block)
    threads = (
        entries
        for entries in sibling_groups.values()
        if len(entries) >= SHORTEST_THREAD
    )
    return {entry: len(entries) for entries in threads for entry in entries}


def _compute_block_weights(
    blocks: list[Block], thread_entries: Mapping[Block, int]
) -> dict[Block, float]:
    """Return the weight applied to each block's paragraph scores."""
    weights = {}
    for block in blocks:
        weights[block] = weights.get(block.parent, 1) / thread_entries.get(block, 1)
    return weights


def _score_paragraph(text: str) -> float:
    commas = text.count(",") + text.count("，") + text.count("、")
    return (1 + commas + min(len(text) // 100, 3)) * min(len(text) / 25, 1)


def _score_containers(
    paragraphs: list[Paragraph],
    stats: _BlockStats,
    weights: Mapping[Block, float],
    levels: int,
) -> Counter[Block]:
    """Score containers by propagating each paragraph's score to at most ``levels`` ancestors."""
    scores = Counter()
    for block, text, _ in paragraphs:
        is_paragraph_div = (
            block.tag == "div" and stats.paragraphs[block] == 1 and not block.is_article
        )
        ancestor = (
            block.parent if block.tag in _PROSE_TAGS or is_paragraph_div else block
        )
        score = _score_paragraph(text) * weights[block]
        for ancestor_weight in ANCESTOR_WEIGHTS[:levels]:
            if ancestor:
                scores[ancestor] += score * ancestor_weight
                ancestor = ancestor.parent
    for block, score in scores.items():
        score = score * ARTICLE_FACTOR + ARTICLE_BONUS if block.is_article else score
        scores[block] = score * (1 - stats.link_density(block))
    return scores


def _find_outermost_wrapper(block: Block, stats: _BlockStats) -> Block:
    """Return the block's outermost wrapper that contains no additional text."""
    chars = stats.chars[block]
    while block.parent and block.tag != "main" and stats.chars[block.parent] == chars:
        block = block.parent
    return block


def _find_article_root(top_candidate: Block, stats: _BlockStats) -> Block:
    """Return the top candidate's enclosing article element, or else its outermost wrapper."""
    ancestor = top_candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or _find_outermost_wrapper(top_candidate, stats)


def _is_legal_notice(block: Block, stats: _BlockStats) -> bool:
    is_short = 0 < stats.chars[block] <= LONGEST_NOTICE
    return is_short and bool(_LEGAL_NOTICE_PATTERN.search(stats.first[block].text))


def main_text(html: str | None) -> str:
    """Extract the article text from an HTML page, one paragraph per line."""
    page = PageTree(html or "")
    paragraphs = _remove_boilerplate(page)
    stats = _BlockStats(page.blocks, paragraphs)
    thread_entries = _find_thread_entries(stats)
    threads = {entry.parent for entry in thread_entries}
    weights = _compute_block_weights(page.blocks, thread_entries)
    scores = _score_containers(paragraphs, stats, weights, len(ANCESTOR_WEIGHTS))
    top_candidate = max(page.blocks, key=scores.__getitem__)
    article = _find_article_root(top_candidate, stats)
    is_link_heavy = (
        article.tag != "article"
        and stats.link_density(top_candidate) > ARTICLE_LINK_DENSITY
    )
    if not scores[top_candidate] or is_link_heavy and scores[top_candidate] < 1:
        return ""
    sibling_threshold = max(SIBLING_POINTS, SIBLING_SHARE * scores[top_candidate])
    # Score direct paragraphs only: an article continuation is a single body of text, whereas
    # comments and teasers are spread over many containers.
    direct_scores = _score_containers(paragraphs, stats, weights, levels=1).items()
    content_blocks = {
        _find_outermost_wrapper(block, stats)
        for block, score in direct_scores
        if score >= sibling_threshold
    }

    def is_continuation(sibling: Block) -> bool:
        has_same_markup = (sibling.tag, sibling.classes) == (
            article.tag,
            article.classes,
        )
        if article.tag in ("article", "main"):
            return has_same_markup and scores[sibling] >= sibling_threshold
        is_next_part = has_same_markup and bool(
            article.classes or article.tag == "section"
        )
        is_prose = sibling.tag in _PROSE_TAGS and sibling not in threads
        is_content = (
            is_next_part
            or is_prose
            and not _is_legal_notice(sibling, stats)
            or sibling in content_blocks
        )
        return is_content and stats.link_density(sibling) < SIBLING_LINK_DENSITY

    def is_embedded_boilerplate(block: Block) -> bool:
        is_menu = (
            block.tag in _MENU_CANDIDATE_TAGS
            and stats.link_density(block) > MENU_LINK_DENSITY
        )
        return is_menu or block.tag == "article" and block in thread_entries

    article_blocks = {article}
    for block in page.blocks[1:]:
        is_nested_content = (
            block.parent in article_blocks and not is_embedded_boilerplate(block)
        )
        if (
            is_nested_content
            or block.parent is article.parent
            and is_continuation(block)
        ):
            article_blocks.add(block)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.block in article_blocks
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each full ``html`` page's article as ``text`` and its code point count as ``n_chars``.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, hidden elements
    and reader comments are removed; the article's headline is kept. Character references are
    decoded, ASCII whitespace within a paragraph collapses to one space, and paragraphs, which also
    end at ``<br>``, are joined by newlines in document order. Ties go to the first container.
    The text is empty for a null or empty page, or one without an article. There is no limit on
    length or nesting depth. Comments are detected by their class, heading or repeated markup. A
    standalone paragraph that is a sibling of the article is kept unless it matches a notice phrase.

    Rows are processed independently, with no shuffle or deduplication, and empty input produces
    empty output. Other columns pass through, nulls included, unless replaced by an output column
    of the same name.
    """

    @arrow_udf("string")
    def extract_articles(html: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in html), pa.string())

    return unnest_row(
        nest_row(pages, text=extract_articles("html")),
        text="text",
        n_chars="bigint(length(text))",
    )
