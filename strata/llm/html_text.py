"""Main text of web pages by tag-path ratios.

Parts of a page with the same role sit under the same path of tags. For every path the length and the punctuation of
its texts are added up; running text scores high on both, menus and captions on neither. Neighbouring paths
smooth each other's scores, both are fused, and the paths above a threshold point to the content. The smallest
element that holds all of it, or the article element around that, is the article, which is returned whole but for the parts that say
what they are: navigation, forms, adverts, comments and the like. A class, id or role may also tell what an element has
beside the article ("has-sidebar"), so its words don't count where the element holds most of the running text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import load_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)
                        |<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>""", re.S | re.I | re.X)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NOISE_TAGS = frozenset("head title nav aside footer form button select menu dialog".split())
# What classes, ids and roles call the parts around an article.
NOISE_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus dialog footer form gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo
    promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
PAGE_NAMES = frozenset(["header", "masthead"])  # an article may have a header of its own
WHOLE_TAGS = frozenset(["html", "body", "main", "article"])  # hold the article, whatever they are called
PUNCTUATION = re.compile(r"[.,;:!?…。，、]")
THRESHOLD = 0.1  # of the best path's score
MOST = 0.8       # of the running text, for an element with a name of noise to stay


def _is_named_noise(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in WHOLE_TAGS:
        return False
    names = {word for value in HINTS.findall(attributes) for word in re.split(r"[^a-z]+", value.lower())}
    return bool(names & NOISE_NAMES) or not in_article and bool(names & PAGE_NAMES)


def text_nodes(page: str) -> list[tuple[int, tuple[tuple[int, str], ...], str, tuple[int, ...]]]:
    """Texts outside tags that are always noise, in page order: number of the block, the open elements from the root, the raw
    text, and the numbers of those open elements whose names speak of noise."""
    stack: list[tuple[int, str, bool, tuple[int, ...]]] = []  # number of the element, tag, noise by tag, elements with names of noise
    nodes, block, opened, at = [], 0, 0, 0

    def add(raw: str) -> None:
        if raw and not (stack and stack[-1][2]):
            nodes.append((block, tuple(x[:2] for x in stack), raw, stack[-1][3] if stack else ()))

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        tag, closing = found[3].lower(), bool(found[2])
        block += tag in BLOCKS
        if tag == "br" or tag in BLOCKS:
            add(" ")
        if closing:
            names = [x[1] for x in stack]
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag):]
            continue
        shut = {"p"} if tag in BLOCKS else set()
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][1] in CLOSES.get(tag, ()) or stack[i][1] in shut:
                del stack[i:]
            elif stack[i][1] in BLOCKS:
                break
        if tag not in VOID:
            opened += 1
            inside = any(x[1] in ("article", "main") for x in stack)
            noise, named = stack[-1][2:] if stack else (False, ())
            stack.append((opened, tag, noise or tag in NOISE_TAGS or tag == "header" and not inside,
                          (*named, opened) if _is_named_noise(tag, found[4], inside) else named))
    add(page[at:])
    return nodes


def _content_paths(nodes) -> set[tuple[str, ...]]:
    """Paths of tags whose texts are long and have punctuation."""
    sums: dict[tuple[str, ...], list[float]] = {}
    for _, path, text, _ in nodes:
        if text.strip():
            total = sums.setdefault(tuple(tag for _, tag in path), [0, 0, 0])
            total[0] += 1
            total[1] += len(text)
            total[2] += len(PUNCTUATION.findall(text)) + 1
    if not sums:
        return set()
    ratios = np.array([[length / n, marks / n] for n, length, marks in sums.values()])
    smooth = (np.pad(ratios, ((1, 1), (0, 0)), "edge")[:-2] + 2 * ratios + np.pad(ratios, ((1, 1), (0, 0)), "edge")[2:]) / 4
    fused = np.sqrt(smooth[:, 0] * smooth[:, 1])
    return {path for path, score in zip(sums, fused) if score >= THRESHOLD * fused.max()}


def _without_noise(nodes):
    """The nodes outside elements with names of noise, but for such elements that hold most of the running text."""
    if not any(named for *_, named in nodes):
        return nodes
    content = _content_paths(nodes)
    running = [(len(text), set(named)) for _, path, text, named in nodes if tuple(tag for _, tag in path) in content]
    # In page order, an outer element comes before those in it, and an article before its comments.
    cleared: set[int] = set()
    for number in sorted({x for *_, named in nodes for x in named}):
        held = sum(size for size, named in running if number in named)
        beside = sum(size for size, named in running if number not in named and named <= cleared)
        if held and held >= MOST * (held + beside):
            cleared.add(number)
    return [node for node in nodes if cleared.issuperset(node[3])]


def main_text(page: str | None) -> str:
    """The article of one page, one line per block. Empty for a null or empty page and one without text."""
    nodes = _without_noise([(block, path, html.unescape(raw), named) for block, path, raw, named in text_nodes(page or "")])
    content = _content_paths(nodes)
    if not content:
        return ""

    # The innermost element that holds all content, and the article around it.
    shared: tuple[tuple[int, str], ...] | None = None
    for _, path, text, _ in nodes:
        if text.strip() and tuple(tag for _, tag in path) in content:
            shared = path if shared is None else tuple(x for x, y in zip(shared, path) if x == y)
    around = [number for number, tag in shared if tag in BLOCKS and tag != "p"]
    root = max([number for number, tag in shared if tag in ("article", "main")] or around or [0])
    lines: dict[int, list[str]] = {}
    for block, path, text, _ in nodes:
        if not root or any(number == root for number, _ in path):
            lines.setdefault(block, []).append(text)
    return "\n".join(line for parts in lines.values() if (line := " ".join("".join(parts).split())))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every row with its other columns and ``text``, the page's main text, which replaces a column of that name.

    Whole pages are read, however long. A null or empty page has an empty text; repeated rows are kept.
    """
    kept = pages.drop("text") if html_col != "text" else pages
    schema = kept.drop(html_col).withColumn("text", F.lit("")).schema

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(html_col)
            for begin in range(0, len(batch), 64):
                part = batch.slice(begin, 64)
                texts = pa.array([main_text(page) for page in part.column(at).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(part.columns) if i != at), texts],
                                                 [*(n for i, n in enumerate(part.schema.names) if i != at), "text"])
    return kept.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").cast("string").alias("html"))
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
