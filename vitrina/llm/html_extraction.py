"""Extract the main text of web pages by deducing the template that pages of one host share.

Every element, named by its path from the root, and every block of text is a token.  Tokens
of a host with the same occurrence vector, that is the same count on each page, form an
equivalence class; a class is known by a sum over the pages, so no page list is ever
gathered.  Classes that occur once on most pages are the host's template, nested by their
paths.  The texts of the template are left out, and what stands between them is the article,
in page order.  Names such as "comments" only count for elements that many pages share.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize

#: Comments, declarations and tags; quoted attribute values may hold ``>``.  What is not closed goes on to the end, so no part is read twice.
_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|$)|'[^']*(?:'|$))?)*)(?:>|$)", re.S
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html head body main article section div header footer nav aside form fieldset h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd table "
    "thead tbody tfoot tr td th caption pre blockquote figure figcaption address details summary hr".split()
)
#: Blocks that the start of any block ends.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements within each other beyond which further ones are read as part of the last, as in pages that close none.
DEEPEST = 128
#: Fewest different pages of a host that tell its template from its articles; below, names alone mark surroundings.
ENOUGH = 5
#: Elements, and words of class, id and role, that mark what surrounds an article.
AROUND = frozenset("head nav header footer aside form button select svg script style textarea title noscript iframe template dialog".split())
_AROUND_NAME = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|menu|nav|navigation|navbar|sidebar|footer|masthead|"
    r"comments?|share|social|related|breadcrumbs?|newsletter|subscribe|popup|modal|contentinfo|complementary|search)(?:$|[-_\s])",
    re.I,
)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)``, one row for each row of ``pages``.

    ``text`` is the article without what surrounds it: character references are decoded,
    white space within a block is one space, and blocks are joined by line ends.  It is
    empty for null and empty pages.  Pages without a host share the template of such
    pages; a page that lacks its host's slot is extracted by itself.  Repeated rows repeat, and
    an empty table gives no rows.  Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    templates = host_templates(rows.select("host", "html"))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = [
                _text(page, slot, frozenset(() if repeated is None else repeated), None if named is None else frozenset(named))
                for page, slot, repeated, named in zip(f["html"], f["slot"], f["repeated"], f["named"])
            ]
            yield pd.DataFrame({"page_id": f["page_id"].astype("Int64"), "url": f["url"], "text": texts})

    joined = rows.join(templates, "host", "left").select("page_id", "url", "html", "slot", "repeated", "named")
    return joined.mapInPandas(extract, "page_id long, url string, text string")


def host_templates(rows: DataFrame) -> DataFrame:
    """``(host, slot, repeated, named)`` from ``(host, html)``.

    ``slot`` is the path of the outermost article or main element of the host's pages, null
    if they have none; ``repeated`` holds the texts of the template and ``named`` its elements
    whose names mark surroundings.  Both are null for a host with fewer than ``ENOUGH``
    different pages.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for host, page, content in zip(f["host"], f["page"], f["html"]):
                for path, (n, chars) in _tokens(content or "").items():
                    found.append((host, page, path, n, chars))
            yield pd.DataFrame(found, columns=["host", "page", "path", "n", "chars"])

    page = F.pmod(F.xxhash64("html"), F.lit(1 << 40))
    tokens = rows.where("html is not null").select("host", page.alias("page"), "html").mapInPandas(count, "host string, page long, path string, n long, chars long")
    tokens = tokens.groupBy("host", "path", "page").agg(F.max("n").alias("n"), F.max("chars").alias("chars"))  # copies of a page count once
    vector = F.sum((F.col("page") * F.col("n")).cast("decimal(30,0)"))
    tokens = tokens.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.sum("n").alias("n"), vector.alias("vector"), F.sum("chars").alias("chars"))
    is_text = F.col("path").startswith("=")
    tokens = materialize(tokens.where(~is_text | (2 * F.col("pages") > ENOUGH)), "template-tokens")
    size = tokens.groupBy("host").agg(F.max("pages").alias("all_pages"), F.max("chars").alias("all_chars"))
    classes = tokens.groupBy("host", "vector", "pages").agg(F.count(F.lit(1)).alias("tokens"))
    valid = (F.col("tokens") > 1) & (F.col("n") == F.col("pages")) & (2 * F.col("pages") > F.col("all_pages"))
    tag = F.regexp_extract("path", r"([a-z0-9]+)[^/]*$", 1)
    main = valid & ~is_text & tag.isin("article", "main") & (F.col("chars") * 2 >= F.col("all_chars"))
    named = F.col("path").endswith("!") & (F.col("pages") > 1) & (10 * F.col("pages") >= F.col("all_pages"))
    found = tokens.join(classes, ["host", "vector", "pages"]).join(size, "host").where(main | named | (valid & is_text))
    found = found.groupBy("host").agg(
        F.min(F.when(main, F.struct(F.size(F.split("path", "/")).alias("depth"), "path")))["path"].alias("slot"),
        F.collect_list(F.when(valid & is_text, F.col("path"))).alias("repeated"),
        F.collect_list(F.when(named, F.col("path"))).alias("named"),
    )
    enough = F.col("all_pages") >= ENOUGH
    return size.join(found, "host", "left").select(
        "host", "slot", *[F.when(enough, F.coalesce(c, F.array().cast("array<string>"))).alias(c) for c in ("repeated", "named")]
    )


def _walk(content: str, known: frozenset[str] | None = None) -> Iterator[tuple[str, str, bool, bool]]:
    """Runs of text in page order as ``(path, text, around, new_block)``; an element opens with an empty run.

    The path of an element whose name marks surroundings ends with ``!``.  If ``known`` is
    given, only such elements in it are taken for surroundings.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    at, fresh = 0, True
    while at <= len(content):
        tag = _TAG.search(content, at)
        stop = tag.start() if tag else len(content)
        if stop > at:
            yield stack[-1][1], content[at:stop], stack[-1][2], fresh
            fresh = False
        if not tag:
            return
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(content, at)
            at = end.end() if end else len(content)
        elif name == "br":
            yield stack[-1][1], " ", stack[-1][2], fresh
            fresh = False
        elif name in BLOCKS or name in AROUND:
            fresh = True
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
                if depth:
                    del stack[depth:]
                continue
            if stack[-1][0] in PARAGRAPHS or name == stack[-1][0] == "li":
                stack.pop()
            if name == "hr":
                continue
            if len(stack) > DEEPEST:
                continue
            marks = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(tag[3])}
            hint = name not in ("html", "body", "article", "main") and any(map(_AROUND_NAME.search, marks.values()))
            label = name + "".join(f".{m}" for m in marks.get("class", "").split()[:1] if not re.search(r"\d", m))
            path = f"{stack[-1][1]}/{label}" + (f"#{marks.get('id', '')}!" if hint else "")
            # An article's own header holds its headline, not the page's.
            heads = name == "header" and re.search(r"/(article|main)\b", stack[-1][1]) is not None
            around = stack[-1][2] or (name in AROUND and not heads) or (hint and (known is None or path in known))
            stack.append((name, path, around))
            yield stack[-1][1], "", around, True


def _blocks(content: str, known: frozenset[str] | None = None) -> tuple[list[str], list[tuple[str, str]]]:
    """The paths of all elements as they open, and of each block of article-like text its path and its text on one line."""
    opened, blocks = [], []
    for path, text, around, fresh in _walk(content, known):
        if fresh:
            blocks.append((path, around, []))
        if text:
            blocks[-1][2].append(text)
        else:
            opened.append(path)
    lines = [(path, " ".join(html.unescape("".join(runs)).split())) for path, around, runs in blocks if runs and not around]
    return opened, [(path, line) for path, line in lines if line]


def _text_token(path: str, line: str) -> str:
    return "=" + blake2b(f"{path} {line}".encode(errors="replace"), digest_size=8).hexdigest()


def _tokens(content: str) -> dict[str, list[int]]:
    """Of each element path and block of text, how often it occurs and how much article-like text lies in it."""
    found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    opened, blocks = _blocks(content)
    for path in opened:
        found[path][0] += 1
    for path, line in blocks:
        found[_text_token(path, line)][0] += 1
        while path:
            found[path][1] += len(line)
            path = path.rpartition("/")[0]
    return {path: counts for path, counts in found.items() if counts[0]}


def _heading(path: str) -> bool:
    return re.search(r"/h[1-6][^/]*$", path) is not None


def _beside(path: str, slot: str) -> bool:
    """Whether a heading or paragraph stands beside the slot or one of its ancestors, not in a container of its own."""
    parent, _, label = path.rpartition("/")
    return re.split(r"[.#!]", label)[0] in PARAGRAPHS and slot.startswith(f"{parent}/")


def _text(content: str | None, slot: str | None, repeated: frozenset[str] = frozenset(), known: frozenset[str] | None = None) -> str:
    """The blocks of text in and beside ``slot``, or the page's own article, or in the whole body if it has neither."""
    opened, blocks = _blocks(content or "", known)
    marked = [(path, line, bool(repeated) and _text_token(path, line) in repeated) for path, line in blocks]
    own = next((p for p in opened if re.search(r"/(article|main)[^/]*$", p)), None)
    for inside in (slot, own):
        within = [path == inside or path.startswith(f"{inside}/") for path, _ in blocks] if inside else []
        if any(w and not old for w, (_, _, old) in zip(within, marked)):
            # Articles of one kind share headings, such as "Ingredients", which belong to each of them.
            return "\n".join(
                line for w, (path, line, old) in zip(within, marked) if (w and (not old or _heading(path))) or (not w and not old and _beside(path, inside))
            )
    return "\n".join(line for _, line, old in marked if not old)
