"""Extract the main content of an HTML page using text-to-tag ratios.

This follows Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line's
ratio is smoothed with a Gaussian kernel, and two-means clustering sets the threshold between
content and boilerplate. The content lines then determine which region of the page to extract. The
region also includes lines with the same markup, so that smoothing does not drop a short heading or
closing line, and adjacent containers that have content paragraphs of their own.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.llm.batches import lengths_to_offsets
from logmill.llm.documents import text_or_empty
from logmill.llm.html_lines import HEADING_TAGS, Block, Line, parse_lines

# Block elements that can be part of an article but are never its container.
_TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_PROSE_TAGS = _TEXT_BLOCK_TAGS | set(
    "caption header hgroup section table tbody td tfoot th thead tr".split()
)
# Weight of a content line when scoring its container, then that container's parent and grandparent.
_ANCESTOR_WEIGHTS = (1, 0.5, 0.25)
# Score multiplier for a container in an article/main landmark, or that starts the article's body.
_MARKED_WEIGHT = 4


def main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract each page's article text, removing menus, ads, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Returns an empty string if the page is null, empty or has no content.
    Malformed HTML is parsed on a best-effort basis. ``sigma`` is the smoothing width, in lines.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py(), sigma) for page in pages), pa.string()
        )

    return extract_main_text(text_or_empty(html))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page. See ``main_text`` for details."""
    lines, blocks = parse_lines(html)
    char_counts = np.array([len(line.text) for line in lines], int)
    non_link_chars = char_counts - np.array([line.link_chars for line in lines], int)
    tags = np.array([line.block.tag for line in lines], str)
    is_candidate = ~_detect_boilerplate(lines, blocks, non_link_chars, tags == "h1")
    is_candidate &= (non_link_chars > char_counts / 4) | (tags == "h1")
    ratios = (
        non_link_chars * is_candidate / np.maximum([line.tags for line in lines], 1)
    )
    if not ratios.any():
        return ""

    smoothed = gaussian_smooth(np.sqrt(ratios), sigma)
    threshold = cluster_threshold(smoothed[ratios > 0])
    is_content = (smoothed >= threshold) & (ratios > 0)
    h1_indices, h2_indices = (
        np.flatnonzero(is_candidate & (tags == tag)) for tag in ("h1", "h2")
    )
    container = _find_main_container(
        lines,
        non_link_chars * is_content,
        h1_indices if len(h1_indices) else h2_indices,
    )
    in_region = _find_content_region(
        lines, blocks, container, non_link_chars * is_content
    )
    # A line that only reaches the threshold after smoothing does not qualify its container.
    is_dense = is_content & (np.sqrt(ratios) >= threshold)
    in_region |= _find_adjacent_content(
        lines, blocks, container, is_content, is_dense, h1_indices
    )
    in_region = _start_region_at_title(
        in_region & is_candidate, h1_indices, non_link_chars
    )
    return "\n\n".join(lines[i].text for i in np.flatnonzero(in_region))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the two-means cluster boundary for positive values, fixing one centroid at zero."""
    threshold = 0.0
    while (boundary := values[values >= threshold].mean() / 2) > threshold:
        threshold = boundary
    return threshold


def _detect_boilerplate(
    lines: list[Line],
    blocks: list[Block],
    non_link_chars: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Return a mask of lines marked up as boilerplate, such as menus, ads and comments.

    Boilerplate markers are ignored on elements that wrap the article, such as a page-wide form or a
    ``has-sidebar`` class. Headings in the article's own header are also preserved.
    """
    cum_chars = lengths_to_offsets(non_link_chars)
    cum_titles = lengths_to_offsets(is_title)
    cum_landmark_lines = lengths_to_offsets([line.block.in_landmark for line in lines])
    depth_deltas = np.zeros(len(lines) + 1, int)
    for block in blocks:
        if not block.is_furniture:
            continue
        start, end = block.first, block.end
        has_title = cum_titles[end] > cum_titles[start]
        has_landmark = (
            not block.parent.in_landmark
            and cum_landmark_lines[end] > cum_landmark_lines[start]
        )
        may_wrap_article = has_title or (has_landmark and not block.is_discussion)
        if may_wrap_article and cum_chars[end] - cum_chars[start] > cum_chars[-1] / 2:
            continue
        depth_deltas[start] += 1
        depth_deltas[end] -= 1
        if block.in_landmark and "header" in f"{block.tag} {block.classes}":
            for i in range(start, end):
                if lines[i].block.tag in HEADING_TAGS:
                    depth_deltas[i] -= 1
                    depth_deltas[i + 1] += 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _find_main_container(
    lines: list[Line], content_chars: np.ndarray, title_indices: np.ndarray
) -> Block:
    """Return the element with the highest weighted count of content characters."""
    content_indices = np.flatnonzero(content_chars)
    # The article starts at the first content line after the title.
    lead_indices = (
        content_indices[content_indices > title_indices[0]][:1]
        if len(title_indices)
        else []
    )
    lead_containers = {_find_nearest_container(lines[i].block) for i in lead_indices}
    scores = Counter()
    for i in content_indices:
        block = _find_nearest_container(lines[i].block)
        if block in lead_containers:
            scores[block] += (_MARKED_WEIGHT - 1) * content_chars[i]
        for weight in _ANCESTOR_WEIGHTS:
            scores[block] += weight * content_chars[i]
            if block.is_landmark or not (block := block.parent):
                break
    return max(
        scores,
        key=lambda block: scores[block] * (_MARKED_WEIGHT if block.in_landmark else 1),
    )


def _find_content_region(
    lines: list[Line], blocks: list[Block], container: Block, content_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the container's prose, lines with its dominant markup, and content between.

    This excludes other elements at the container's start or end, such as a notice or comment list.
    """
    article = _find_enclosing_article(container)
    # Map each block to the ID of its tag/class path from the container, and whether it's all prose.
    paths: dict[Block, tuple[int, bool]] = {}
    id_by_path: dict[tuple, int] = {}
    for block in blocks:
        if (
            block is article
            or block is container
            or _are_sibling_sections(block, container)
        ):
            paths[block] = 0, True
        elif block.parent in paths:
            path_id, is_prose = paths[block.parent]
            path_id = id_by_path.setdefault(
                (path_id, block.tag, block.classes), len(id_by_path) + 1
            )
            paths[block] = path_id, is_prose and block.tag in _PROSE_TAGS
    path_id, is_prose = map(
        np.array, zip(*[paths.get(line.block, (-1, False)) for line in lines])
    )

    content_indices = np.flatnonzero(content_chars * (path_id >= 0))
    direct_indices = [
        i
        for i in content_indices
        if _find_nearest_container(lines[i].block) is container
    ] or content_indices
    in_region = is_prose | (
        path_id
        == np.bincount(path_id[direct_indices], content_chars[direct_indices]).argmax()
    )
    if article.tag != "article":
        core_indices = content_indices[in_region[content_indices]]
        content_indices = content_indices[
            (core_indices[0] < content_indices) & (content_indices < core_indices[-1])
        ]
    in_region[content_indices] = True
    return in_region


def _find_adjacent_content(
    lines: list[Line],
    blocks: list[Block],
    container: Block,
    is_content: np.ndarray,
    is_dense: np.ndarray,
    title_indices: np.ndarray,
) -> np.ndarray:
    """Return a mask of prose and content lines in adjacent subtrees with a text-dense paragraph.

    A subtree must be inside the container, or inside an ancestor of the container or title. It must
    not precede the title, lie outside the container's landmark, or be a separate article.
    """
    ancestors, ancestor = {container}, container
    while ancestor.parent and not ancestor.is_landmark:
        ancestors.add(ancestor := ancestor.parent)
    title_idx = (
        title_indices[0]
        if len(title_indices) and title_indices[0] < container.end
        else -1
    )
    # Map each block to its subtree root, and whether its path is all prose or full-subtree wrappers.
    subtrees: dict[Block, tuple[Block, bool]] = {}
    for block in blocks:
        if block in ancestors or block.is_landmark:
            continue
        if block.parent in ancestors and block.tag not in _TEXT_BLOCK_TAGS:
            subtrees[block] = block, True
            if block.first <= title_idx < block.end:
                ancestors.add(block)
        elif block.parent in subtrees:
            root, is_prose = subtrees[block.parent]
            is_wrapper = (block.first, block.end) == (root.first, root.end)
            subtrees[block] = root, is_prose and (
                is_wrapper or block.tag in _PROSE_TAGS
            )

    line_subtrees = [subtrees.get(line.block, (None, False)) for line in lines]
    selected_roots = {
        root
        for line, (root, is_prose), line_is_dense in zip(lines, line_subtrees, is_dense)
        if line_is_dense and is_prose and root.end > title_idx
        if line.block.tag in _TEXT_BLOCK_TAGS or line.block.end - line.block.first > 1
    }
    is_selected, is_prose = np.array(
        [(root in selected_roots, is_prose) for root, is_prose in line_subtrees]
    ).T
    return is_selected & (is_prose | is_content)


def _start_region_at_title(
    in_region: np.ndarray, title_indices: np.ndarray, char_counts: np.ndarray
) -> np.ndarray:
    """Move the start of the region to its title, which may precede it by a few lines."""
    start = in_region.argmax()
    inside = title_indices[in_region[title_indices]]
    preceding = title_indices[(start - 4 <= title_indices) & (title_indices < start)]
    for title_idx in [*inside, *preceding[::-1]][:1]:
        if (
            char_counts[:title_idx][in_region[:title_idx]].sum()
            < char_counts[in_region].sum() / 10
        ):
            in_region[:title_idx], in_region[title_idx] = False, True
    return in_region


def _find_nearest_container(block: Block) -> Block:
    """Return the nearest enclosing container, skipping text blocks and single-line wrappers."""
    while block.parent and not block.is_landmark:
        if block.tag not in _TEXT_BLOCK_TAGS and block.end - block.first > 1:
            break
        block = block.parent
    return block


def _find_enclosing_article(block: Block) -> Block:
    ancestor = block
    while ancestor.in_landmark and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor if ancestor.in_landmark else block


def _are_sibling_sections(left: Block, right: Block) -> bool:
    """Check whether two elements are sibling article sections with the same tag and classes."""
    is_match = (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )
    return is_match and (
        left.tag == "section" or (left.tag != "article" and bool(left.classes))
    )
