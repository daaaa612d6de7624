"""Main text of web pages by deducing each site's template.

Pages are read as nested regions; a region's path (tags with their classes and
ids) is its token.  Over the pages of one host, tokens with the same occurrence
vector form an equivalence class.  Frequent classes whose tokens stand once in
a page nest into the site's template.  The text lies in the template's slots:
the deepest slot that holds most of it is the article's core, the slots around
it that add more of the article belong to it, and slots outside it that say the
same on every page belong to the template.  Menus, forms, adverts and the like
are told by their tags and names.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwave.llm.text import map_text
from heatwave.session import checkpointed, new_work_dir

#: Elements whose content is never part of an article.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog fieldset footer head iframe input menu nav noscript object select svg"
    " template textarea video".split())
#: Elements whose content is not markup.
RAW = "script|style|textarea|title|noscript|iframe|xmp"
#: Elements that do not begin a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup td th time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph or item of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
#: Elements that hold the article, whatever their names say.
HOLDERS = frozenset("html body main article".split())
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Regions whose header belongs to the article.
ARTICLE = re.compile(r"/(?:article|main)\b|[. ](?:article|content|entry|main|post|story)(?=[ /]|$)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Words in classes, ids and roles that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disclaimer|disqus"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies"
    r"|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)"
    r"|<[/a-z!?][^>]*(?:>|$)", re.I | re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def page_blocks(html: str) -> tuple[list[tuple[str, str, bool]], Counter]:
    """A page's blocks of text in order, each with the path of its region and
    whether it surrounds the article, and how often each region occurs.

    A name that marks surroundings does not count for a region with most of the
    page's text, unless the page's title is elsewhere: it then names a layout.
    The same holds for a form.  Such a name on an element within a line counts
    only if the block has no other text.
    """
    blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
    titled: set[int] = set()
    regions: Counter = Counter()
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
    inline: list[tuple[str, bool]] = []
    held: list[tuple[str, bool]] = []

    def close() -> None:
        text = " ".join(unescape("".join(text for text, _ in held)).split())
        if text and any(shown and not text.isspace() for text, shown in held):
            tag, path, hidden, named = stack[-1]
            blocks.append((path, text, hidden, named))
            if tag == "h1" and not hidden:
                titled.update(named or (0,))
        held.clear()

    def keep(text: str) -> None:
        if text:
            held.append((text, not any(hidden for _, hidden in inline)))

    at = 0
    for token in _TOKEN.finditer(html):
        keep(html[at:token.start()])
        at = token.end()
        end, tag, rest = token.group(2), (token.group(3) or "").lower(), token.group(4) or ""
        if not tag:
            continue
        if stack[-1][0] == "head" and not end and tag not in IN_HEAD:
            close()
            stack.pop()
        names = " ".join(b or c or d for _, b, c, d in _NAMES.findall(rest)) if "=" in rest else ""
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                keep(" ")
            if end:
                for k in range(len(inline) - 1, -1, -1):
                    if inline[k][0] == tag:
                        del inline[k:]
                        break
            elif tag not in EMPTY and names:
                inline.append((tag, bool(SURROUNDINGS.search(names))))
            continue
        close()
        inline.clear()
        if end:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] in SIBLINGS.get(tag, ()) or stack[-1][0] == "p":
            stack.pop()
        _, above, hidden, named = stack[-1]
        path = f"{above}/{tag}" + (f".{names}" if names else "")
        hidden = hidden or tag in LEFT_OUT or (tag == "header" and not ARTICLE.search(above))
        if tag == "form" or (names and tag not in HOLDERS and SURROUNDINGS.search(names)):
            named = (*named, token.end())
        regions[path] += 1
        if tag not in EMPTY:
            stack.append((tag, path, hidden, named))
    keep(html[at:])
    close()
    sizes: Counter = Counter()
    for _, text, hidden, named in blocks:
        if not hidden:
            for region in (0, *named):
                sizes[region] += len(text)
    layout = {r for r, size in sizes.items() if 2 * size > sizes[0] and (r in titled or not titled)}
    return [(path, text, hidden or not layout.issuperset(named)) for path, text, hidden, named in blocks], regions


def site_templates(pages: DataFrame, frequent: float = 0.5, most: float = 0.7) -> DataFrame:
    """Each host's template: ``host``, the ``main`` region's path, and the
    paths of ``fixed`` regions, which say the same on every page.

    ``pages`` holds ``page_id``, ``host`` and ``html``.  The row for the empty
    host covers all pages together; it serves hosts with under three pages.
    """

    def regions(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for page, (host, html) in enumerate(zip(part.column("host").to_pylist(), part.column("html").to_pylist())):
            blocks, found = page_blocks(html or "")
            size, marked, own = Counter(), Counter(), {}
            for path, text, hidden in blocks:
                own[path] = own.get(path, "") + text
                parts, counted = path.split("/"), marked if hidden else size
                for k in range(2, len(parts) + 1):
                    counted["/".join(parts[:k])] += len(text)
            whole = max(size.values(), default=0)
            rows += [(page, host, path, n, size[path], marked[path], whole, own.get(path, "")) for path, n in found.items()]
        page, *columns = zip(*rows) if rows else [()] * 8
        return pa.record_batch([part.column("page_id").take(pa.array(page, pa.int64())), *[
            pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), *[pa.int64()] * 4, pa.string()))]],
            ["page_id", "host", "path", "n", "size", "marked", "whole", "own"])

    own = F.xxhash64("own")
    tokens = checkpointed(map_text(pages, regions, "page_id bigint, host string, path string, n bigint, size bigint, marked bigint, whole bigint, own string", "html")
              .groupBy("host", "path").agg(
                  F.count("*").alias("pages"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                  F.sum("marked").alias("marked"), F.sum("whole").alias("whole"),
                  F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"), F.min(own).alias("low"), F.max(own).alias("high")))
    everywhere = tokens.groupBy("path").agg(
        *[F.sum(c).alias(c) for c in ("pages", "n", "size", "marked", "whole")], F.bit_xor("vector").alias("vector"),
        F.min("low").alias("low"), F.max("high").alias("high")).withColumn("host", F.lit(""))
    tokens = tokens.where("host <> ''").unionByName(everywhere)
    site, same = Window.partitionBy("host"), Window.partitionBy("host", "vector", "pages")
    template = (tokens.withColumn("all", F.max("pages").over(site))
                .where((F.col("pages") >= F.col("all") * frequent) & (F.col("n") == F.col("pages")))
                .withColumn("class", F.count("*").over(same)).where("class > 1"))
    depth = F.size(F.split("path", "/"))
    tag = F.regexp_extract("path", r"/([^/.]*)[^/]*$", 1)
    holds = (F.col("size") > 0) & (F.col("size") >= F.col("whole") * most) & ~tag.isin(*HEADINGS)
    fixed = (F.col("low") == F.col("high")) & (F.col("pages") >= 10) & ~holds & ~tag.isin(*HEADINGS)
    region = F.struct(depth.alias("depth"), "path", "size", "marked", tag.alias("tag"))
    core = F.col("core")

    def belongs(r: Column) -> Column:
        """Whether ``r`` around the deepest region adds text of the article."""
        text, marked = r["size"] - core["size"], r["marked"] - core["marked"]
        article = (r["tag"] == "article") | ((r["tag"] == "main") & ~core["path"].contains("/article"))
        return F.startswith(F.concat(core["path"], F.lit("/")), F.concat(r["path"], F.lit("/"))) & (
            article | (marked == 0) | ((text >= marked) & ~r["tag"].isin("html", "body")))

    return template.groupBy("host").agg(
        F.max("all").alias("pages"), F.collect_list(F.when(holds, region)).alias("regions"),
        F.collect_set(F.when(fixed, F.col("path"))).alias("fixed")).where("pages > 2 or host = ''").withColumn(
        "core", F.array_max("regions")).select(
        "host", "pages", F.array_min(F.filter("regions", belongs))["path"].alias("main"), "fixed")


def main_text(html: str, main: str | None, fixed: frozenset[str] | set[str]) -> str:
    """The article's blocks, one to a line.  A page without the region ``main``
    gives all blocks that neither surround an article nor are ``fixed``."""
    blocks = [b for b in page_blocks(html)[0] if not b[2]]
    inside = [b for b in blocks if main and (b[0] == main or b[0].startswith(main + "/"))]
    return "\n".join(text for _, text, _ in inside or [b for b in blocks if b[0] not in fixed])


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``
    (``page_id``, ``host``, ``url``, ``html``).

    Null html gives an empty text.  White space inside a block becomes one
    space.  Templates are written as a small table first, so that Spark knows
    its size when it joins the pages to it.
    """
    spark = pages.sparkSession
    path = new_work_dir(spark, "templates")
    site_templates(pages.select("page_id", F.coalesce("host", F.lit("")).alias("host"), "html")).write.parquet(path)
    templates = spark.read.schema("host string, main string, fixed array<string>").parquet(path)
    common = templates.where("host = ''").select("main", "fixed").first() or (None, [])

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html or "", main or common[0], set(common[1] if fixed is None else fixed)) for html, main, fixed in zip(
            *(part.column(c).to_pylist() for c in ("html", "main", "fixed")))]
        return pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html", "host").join(templates.where("host <> ''").select("host", "main", "fixed"), "host", "left")
    return map_text(rows.select("page_id", "url", "html", "main", "fixed"), extract,
                    "page_id bigint, url string, text string, n_chars bigint", "html")
