"""Extract the main article from a page's text blocks after template detection."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

from marketlens.llm.html_blocks import Block, Element


def select_article_blocks(
    blocks: Sequence[Block], template_flags: Sequence[bool]
) -> list[Block]:
    """Return the article's blocks, excluding template blocks and those the markup puts outside it.

    An article declared in the markup is kept in full. Otherwise, blocks are selected by position.
    """
    candidates = [
        b
        for b, is_template in zip(blocks, template_flags)
        if not (is_template or b.is_furniture)
    ]
    containers = {block.element.content for block in candidates} - {None}
    containers = {element for element in containers if element.is_article} or containers
    headline_containers = {element for element in containers if element.has_headline}
    content_blocks = [
        block
        for block in candidates
        if block.element.content in (headline_containers or containers)
    ]
    # Without a headline, a small declared article is more likely a teaser for another page.
    if not headline_containers and 5 * _count_chars(content_blocks) <= _count_chars(
        candidates
    ):
        content_blocks = candidates
    if not all(block.in_article for block in content_blocks):
        content_blocks = _drop_navigation_blocks(content_blocks)
        # Gaps and islands: original index minus filtered index is constant within a contiguous run.
        positions = {block: position for position, block in enumerate(blocks)}
        content_blocks = _select_main_blocks(
            {block: positions[block] - i for i, block in enumerate(content_blocks)}
        )
    selected = set(content_blocks)
    return [
        b
        for b in candidates
        if b in selected or (b.element.tag == "h1" and not headline_containers)
    ]


def _drop_navigation_blocks(blocks: list[Block]) -> list[Block]:
    """Drop link-heavy blocks, except headlines and those among regular paragraphs or list items."""
    text_groups = {
        (b.element.parent, b.element.tag) for b in blocks if not b.mostly_links
    }
    return [
        block
        for block in blocks
        if not block.mostly_links
        or block.element.tag == "h1"
        or (
            block.element.tag in ("p", "li")
            and (block.element.parent, block.element.tag) in text_groups
        )
    ]


def _select_main_blocks(run_by_block: Mapping[Block, int]) -> list[Block]:
    """Select main-section blocks and contiguous ancestor blocks with no class, id or role."""
    main_sections = _find_main_sections(run_by_block) if run_by_block else set()
    main_runs = {
        run
        for block, run in run_by_block.items()
        if block.element.section in main_sections
    }
    ancestors: set[Element] = set()
    for section in main_sections:
        while (section := section.parent) and section not in ancestors:
            ancestors.add(section)
    cache: dict[Element | None, bool] = {None: False} | dict.fromkeys(
        main_sections, True
    )

    def is_in_main_section(section: Element | None) -> bool:
        path = []
        while section not in cache:
            path.append(section)
            section = section.parent
        cache.update(dict.fromkeys(path, cache[section]))
        return cache[section]

    return [
        block
        for block, run in run_by_block.items()
        if is_in_main_section(block.element.section)
        or (
            block.element.section in ancestors
            and run in main_runs
            and not block.element.names
        )
    ]


def _find_main_sections(run_by_block: Mapping[Block, int]) -> set[Element]:
    """Return the sections after the headline, large nearby sections, and their matching siblings.

    The section with the most text is also included if the sections after the headline are short,
    and is the fallback if there is no headline.
    """
    char_counts = Counter()
    for block in run_by_block:
        char_counts[block.element.section] += len(block.text)
    main_sections = {
        next_block.element.section
        for block, next_block in pairwise(run_by_block)
        if block.element.tag == "h1"
    }
    [(longest_section, max_chars)] = char_counts.most_common(1)
    if 3 * sum(char_counts[section] for section in main_sections) < max_chars:
        main_sections.add(longest_section)

    def get_group_key(section: Element) -> object:
        is_groupable = section.names or section.tag == "section"
        return (section.parent, section.tag, section.names) if is_groupable else section

    main_runs = {
        run
        for block, run in run_by_block.items()
        if block.element.section in main_sections
    }
    nearby_sections = {
        block.element.section for block, run in run_by_block.items() if run in main_runs
    }
    max_main_chars = max(char_counts[section] for section in main_sections)
    group_keys = {
        get_group_key(s)
        for s in nearby_sections
        if s in main_sections or 2 * char_counts[s] >= max_main_chars
    }
    return {section for section in char_counts if get_group_key(section) in group_keys}


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
