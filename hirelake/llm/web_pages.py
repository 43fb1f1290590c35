"""Main text of web pages, found by deducing each site's template.

Pages of one host come from one template.  Its tokens are tags, told apart by
their path (tags and classes), and the words between them.  Tokens that occur
equally often on every page of the host form an equivalence class; classes that
hold tags and occur on most pages are the template.  An element with nothing but
words of the template, such as a notice that every page repeats, is no page's own
text; the elements whose words vary are.  A short line that nearly every page has
before or after them is none either, while one between them, such as a fixed
heading, belongs to the article.  Menus, adverts and comments vary too.  They are
known by their tags and names, which never count for an element that holds most
of a page's article.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.common import map_arrow, remembered, slices, texts

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that tell places in a page apart even without a name, and those whose names say nothing about their text.
_SECTIONS = frozenset("article body div main section td".split())
_WHOLE = frozenset("article body html main".split())
#: Elements that hold no article text, by tag and by a word in their class, id or role.
_ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog head".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comments complementary contentinfo cookie cookies disqus "
    "footer masthead modal nav navbar navigation newsletter pager pagination popup promo promoted sidebar sponsor sponsored "
    "toolbar widget "
    "anzeige anzeigen kommentare werbung commentaires publicite anuncio anuncios comentarios publicidad".split())
#: Words that also name parts of an article (related work, a search term).  They count where the rest of
#: the name says no more than place and shape.
_ASIDE_TITLES = frozenset(
    "banner comment consent header login menu notice notices promotion related replies search share sharing signup social "
    "subscribe teaser kommentar commentaire comentario".split())
_SHAPES = frozenset(
    "area articles bar block bottom box button buttons container field form global group icons inner input item items left "
    "links list main outer page panel posts right section side site stories top unit wrap wrapper".split())
#: An element of this kind ends one of the same kind that was left open.
_ENDS = {t: frozenset(e.split()) for t, e in {
    "p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option",
}.items()}
_BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                          "nav ol p pre section table ul".split())


@remembered
def _looks_aside(tag: str, names: str, in_section: bool) -> bool:
    """Whether an element looks like a menu, advert or the like.  The header of
    a section holds its heading."""
    heading = frozenset(["header"] if in_section else [])
    if tag in _ASIDE_TAGS - heading:
        return True
    for name in names.split():
        words = frozenset(re.findall(r"[a-z]+", name))
        if words & _ASIDE_WORDS or (words & (_ASIDE_TITLES - heading) and words <= _ASIDE_TITLES | _SHAPES):
            return True
    return False


def blocks(page: str) -> Iterator[tuple[str, str, int]]:
    """Walk through a page.  Yields (path, "", 0) where a section or named element starts, and
    (path, text, weight) for each block of text; text in links weighs a tenth.
    A star in the path marks an element that looks like a menu, advert or the like."""
    stack: list[tuple[str, str]] = [("", "")]  # tag, path of its section
    parts: list[str] = []
    at = linked = 0
    link = False

    def block() -> Iterator[tuple[str, str, int]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield stack[-1][1], text, 10 * len(text) - 9 * min(linked, len(text))

    for m in _MARKUP.finditer(page):
        parts.append(page[at:m.start()])
        if link:
            linked += m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                link = not m[2]
            continue
        yield from block()
        linked = 0
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        ends = _ENDS.get(tag, frozenset()) | (frozenset("p") if tag in _BLOCKS_END_P else frozenset())
        if stack[-1][0] in ends:
            stack.pop()
        if tag in _VOID or m[4].endswith("/"):
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower()
        words = re.findall(r"[a-z]+", names)
        path = stack[-1][1]
        in_section = "/article" in path or "/main" in path or "/section" in path
        looks = tag not in _WHOLE and _looks_aside(tag, names, in_section)
        if tag in _SECTIONS or looks or words:
            path = f"{path}/{'*' if looks else ''}{tag}{''.join('.' + w for w in words)}"
            yield path, "", 0
        stack.append((tag, path))
    parts.append(page[at:])
    yield from block()


@remembered
def _marked(path: str) -> tuple[str, ...]:
    """The marked elements around a place."""
    parts = path.split("/")
    return tuple("/".join(parts[:i + 1]) for i, part in enumerate(parts) if part.startswith("*"))


def own_blocks(page: str) -> list[tuple[str, str, int]]:
    """Blocks of text outside menus, adverts and the like.  A marked element
    stays if it holds most of the page's article: its first ``article`` element,
    else ``main``, else all text."""
    found = list(blocks(page))
    starts = [path for path, text, _ in found if not text]
    body = next((p for tag in ("article", "main") for p in starts if p.rpartition("/")[2].split(".")[0] == tag), "")
    total, held = 0, defaultdict(int)
    for path, text, weight in found:
        if text and (path == body or path.startswith(f"{body}/") or not body):
            total += weight
            for element in _marked(path):
                held[element] += weight
    return [b for b in found if b[1] and all(2 * held[e] > total for e in _marked(b[0]))]


def _site(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, "^[a-zA-Z]+://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


@remembered
def _tags(path: str) -> str:
    return re.sub(r"\.[a-z]+", "", path)


def _words_token(path: str, text: str) -> int:
    """The words of a block as one token, told apart by the tags around them.
    Words that never change together have the same occurrence vector."""
    raw = f"{_tags(path)}\n{text}".encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True)


def template_words(pages: DataFrame, page_share: float = 0.5, line_share: float = 0.9, least_pages: int = 4) -> DataFrame:
    """The words of each host's template, from ``pages`` (``host`` and ``html``):
    columns ``host``, ``template``, a list of tokens, and ``lines``, those that
    count even beside words that vary.

    Occurrence vectors are compared by a hash that is added up page by page, so
    a host with a third of all pages costs no more memory than a small one.  A
    class counts if it is on ``page_share`` of a host's pages and on more than
    one.  Lines must be on ``line_share`` of at least ``least_pages`` pages, as
    fewer may be versions of one text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found: dict[tuple[str, str | int], list[int]] = defaultdict(lambda: [0, 0])
            for host, page in zip(batch.column("host").to_pylist(), texts(batch, "html"), strict=True):
                own = Counter(_words_token(path, text) if text else path for path, text, _ in blocks(page))
                own[""] = 1
                content = zlib.crc32(page.encode("utf-8", "surrogatepass"))
                vector = {n: hash((content, len(page), n)) & 0xFFFFFFFFFF for n in set(own.values())}
                for token, times in own.items():
                    total = found[host, token]
                    total[0] += 1
                    total[1] += vector[times]
            tokens = [t for _, t in found]
            yield pa.RecordBatch.from_arrays([
                pa.array([h for h, _ in found], pa.string()),
                pa.array([t if isinstance(t, str) else None for t in tokens], pa.string()),
                pa.array([None if isinstance(t, str) else t for t in tokens], pa.int64()),
                *(pa.array([v[i] for v in found.values()], pa.int64()) for i in (0, 1))],
                ["host", "path", "words", "pages", "vector"])

    tokens = (map_arrow(pages.select("host", "html"), run,
                        "host string, path string, words bigint, pages bigint, vector bigint")
              .groupBy("host", "path", "words").agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector"))
              .where(F.col("pages") > 1))
    whole = tokens.where(F.col("path") == "").select("host", F.col("pages").alias("all_pages"))
    classes = (tokens.join(whole, "host").where(F.col("pages") >= page_share * F.col("all_pages"))
               .groupBy("host", "pages", "vector", "all_pages")
               .agg(F.count("path").alias("tags"), F.collect_list("words").alias("words")))
    everywhere = (F.col("pages") >= line_share * F.col("all_pages")) & (F.col("all_pages") >= least_pages)
    return (classes.where((F.col("tags") > 0) & (F.size("words") > 0))
            .groupBy("host").agg(F.flatten(F.collect_list("words")).alias("template"),
                                 F.flatten(F.collect_list(F.when(everywhere, F.col("words")))).alias("lines")))


def page_text(page: str, template: frozenset[int], lines: frozenset[int]) -> str:
    """The main text of one page, given the words of its site's template."""
    found = own_blocks(page)
    tokens = [_words_token(path, text) if template else 0 for path, text, _ in found]
    vary = {path for (path, _, _), token in zip(found, tokens, strict=True) if token not in template}
    kept = [i for i, (path, _, _) in enumerate(found) if path in vary]
    length = sum(len(text) for _, text, _ in found)
    if 2 * sum(len(found[i][1]) for i in kept) < length:
        kept = list(range(len(found)))
    own = [i for i in kept if tokens[i] not in lines]
    if own:
        between = [i for i in kept if own[0] <= i <= own[-1]]
        # More than a few lines are the common part of a text in several versions.
        if 10 * sum(len(found[i][1]) for i in kept if i not in between) < length:
            kept = between
    return "\n\n".join(found[i][1] for i in kept)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """Columns ``key``, ``url`` and ``text``: the main text of every page.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by an empty line in page order.  Elements that hold
    only words of the template are left out, unless they are most of a page's
    text: then the site's pages are versions of one text.  A missing or empty page gives an
    empty text.
    """
    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(markup).alias("html"),
                        _site(url).alias("host"))
    rows = rows.join(template_words(rows), "host", "left").select("key", "url", "html", "template", "lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            known = (batch.column(c).to_pylist() for c in ("template", "lines"))
            result = [page_text(page, frozenset(template or ()), frozenset(lines or ()))
                      for page, template, lines in zip(texts(batch, "html"), *known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(result, pa.string())],
                                             ["key", "url", "text"])

    return map_arrow(rows, run, f"key {kind}, url string, text string").withColumnsRenamed({"key": key, "url": url})
