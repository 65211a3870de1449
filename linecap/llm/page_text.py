"""Main text of web pages by wrappers inferred per host.

A wrapper is a union-free regular expression over a host's pages. It grows by
aligning one page's token stream after another with it: a tag that is not where
the wrapper expects it makes what was skipped optional, a tag that comes again
turns the tokens in between into a repeated group, and texts that differ become
a slot. Wrappers of parts of a host are aligned with each other in the same way,
so pages are read where they lie and only wrappers are shuffled.

The wrapper then tells which of its slots hold the article: the text of its
``article`` or ``main`` element or else of the innermost container with most of
the host's running text, without the parts marked as boilerplate, lists of links and texts
that all pages share, unless these are most of it. Pages are cut along those paths.

Edge cases: NULL, empty or text-free pages give an empty text. Elements may be nested to any depth. Pages cut off in
the middle are read to their end. A page without the host's article region gives
all its text outside boilerplate. A page without a host shares the wrapper of
all such pages. Repeated pages give equal texts. ``text`` replaces an input
column of that name; others pass through.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linecap.llm.corpus import corpus_table, mapped_columns
from linecap.operators.materialize import checkpointed

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARKS = re.compile(r"[\W_]+")
_WORDS = re.compile(r"[^\W_]+")

#: Elements that end a line of text. All others but links are formatting inside a line, which a wrapper passes over.
BREAKS = frozenset("br hr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements inside a line that never hold article text.
CONTROLS = frozenset("button select".split())
#: Elements that never hold article text.
ASIDE = frozenset("nav footer aside form button select dialog menu header head".split())
#: Elements that are boilerplate by no name: names of a whole page or article also tell what stands in it.
WHOLE = frozenset("html body article main".split())
#: Names in class, id and role that mark boilerplate, without hyphens and the like.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets "
    "adbox adcontainer adslot adunit adwrapper articlefooter authorbox bottomnav breadcrumbnav commentform commentlist commentrespond commentsarea "
    "commentssection contentinfo cookiebanner cookieconsent cookienotice entryfooter footernav footerwidgets globalfooter globalheader globalnav "
    "leftsidebar mainmenu mainnav mainnavigation masthead navlinks navmenu newslettersignup pagefooter pageheader postcomments postfooter "
    "postnavigation primarymenu primarynav relatedarticles relatedcontent relatedposts rightsidebar sharebar sharebuttons sidebarleft "
    "sidebarright sidenav sitefooter siteheader sitenav sitenavigation sociallinks socialshare topbar topmenu topnav widgetarea".split()
)
MAIN_NAMES = frozenset(
    "article articlebody articlecontent articletext blogpost bodycontent content contentbody entry entrybody entrycontent main maincontent "
    "pagecontent post postbody postcontent posttext sitecontent story storybody storycontent storytext".split()
)
#: Words that end such a name, and that begin one; names that tell what an element has or lacks are none.
ASIDE_ENDS = frozenset("ad ads advert advertisement banner breadcrumbs comments menu nav navigation newsletter promo replies sidebar widget".split())
ASIDE_BEGINS = frozenset("ad ads advert comments cookie promo sponsored".split())
STATES = frozenset("has have hide is no not show with without".split())
#: A start tag of the key ends an open element of its value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("article aside body div footer form header main nav section table td th ul ol".split())
#: Deeper elements have no place in the wrapper; of them, those marked as boilerplate are left out.
MAX_DEPTH = 40
#: Hosts whose wrappers a task holds before it hands them on.
HELD_HOSTS = 1000


def _signature(tag: str, attrs: str) -> str:
    """A tag with those of its class, id and role names that say what it is for."""
    if not attrs:
        return tag
    given = [n.lower() for m in _NAMES.finditer(attrs) for n in m[m.lastindex].split()]
    names = {_MARKS.sub("", n) for n in given} & (ASIDE_NAMES | MAIN_NAMES)
    for words in map(_WORDS.findall, given):
        if len(words) > 1 and not STATES & set(words) and (words[-1] in ASIDE_ENDS or words[0] in ASIDE_BEGINS):
            names.add("widget")
    return ".".join([tag, *sorted(names)])


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """Start (``<``), end (``>``), break (``|``) and text (``#``) tokens of a page,
    with the end tags that authors leave out."""
    open_tags: list[str] = []
    signatures: dict[tuple[str, str], str] = {}
    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield "#", page[at : m.start()]
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in BREAKS:
            yield "|", tag
        elif tag not in BLOCKS and tag not in CONTROLS and tag != "a":
            continue
        elif m["end"]:
            if tag in open_tags:
                while True:
                    last = open_tags.pop()
                    yield ">", last
                    if last == tag:
                        break
        else:
            ended = ENDS.get(tag, ()) if tag != "a" else ("a",)
            while open_tags and (open_tags[-1] in ended or open_tags[-1] == "p" and tag in BLOCKS or open_tags[-1] == "a" and tag in SCOPE | {"p"}):
                yield ">", open_tags.pop()
            if ended and tag in ENDS:
                inner = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i] in ended or open_tags[i] in SCOPE - set(ended)), -1)
                if inner >= 0 and open_tags[inner] in ended:
                    while len(open_tags) > inner:
                        yield ">", open_tags.pop()
            open_tags.append(tag)
            key = (tag, m["attrs"])
            if key not in signatures:
                signatures[key] = _signature(*key)
            yield "<", signatures[key]
    if page[at:]:
        yield "#", page[at:]


class Wrapper:
    """One element of a wrapper: a tag and the level of groups inside it.

    ``groups`` is the expected order of distinct child tags; a group of several is a
    repeated group. A child met in fewer instances than its parent is optional.
    """

    __slots__ = ("among", "chars", "constant", "groups", "kids", "linked", "repeated", "seen", "tick")

    def __init__(self, among: int = 0, seen: int = 0, repeated: bool = False, chars: int = 0, linked: int = 0, constant: str | None = "", groups=(), kids=None):
        self.among, self.seen, self.repeated = among, seen, repeated
        self.chars, self.linked, self.constant = chars, linked, constant
        self.groups, self.kids = [list(g) for g in groups], {k: Wrapper(*v) for k, v in (kids or {}).items()}
        self.tick = -1

    def packed(self) -> list:
        return [self.among, self.seen, self.repeated, self.chars, self.linked, self.constant, self.groups, {k: v.packed() for k, v in self.kids.items()}]

    def expect(self, tag: str, cursor: int) -> int:
        """Align a child tag met after group ``cursor``; returns the group it is in."""
        here = next((i for i, g in enumerate(self.groups) if tag in g), None)
        if here is None:
            self.groups.insert(cursor + 1, [tag])
            self.kids[tag] = Wrapper()
            return cursor + 1
        if here < cursor:
            self.groups[here : cursor + 1] = [[t for g in self.groups[here : cursor + 1] for t in g]]
        return here

    def child(self, tag: str) -> Wrapper:
        kid = self.kids[tag]
        if kid.tick == self.seen:
            kid.repeated = True
        else:
            kid.among += 1
            kid.tick = self.seen
        return kid

    def text(self, text: str, linked: bool) -> None:
        n = len(text)
        if self.constant is not None:
            name = text if n <= 80 else f"{text[:60]}... {xxhash.xxh3_128_hexdigest(text.encode(errors='surrogatepass'))}"
            self.constant = name if self.chars == 0 and self.constant == "" else self.constant if self.constant == name else None
        self.chars += n
        self.linked += n * linked

    def absorb(self, page: str) -> None:
        """Align a page's token stream with the wrapper."""
        self.seen += 1
        stack, links, deep = [[self, -1]], 0, 0
        for kind, what in tokens(page):
            if kind == "<":
                if what.split(".")[0] == "a":
                    links += 1
                elif len(stack) > MAX_DEPTH:
                    deep += 1
                else:
                    top = stack[-1]
                    top[1] = top[0].expect(what, top[1])
                    kid = top[0].child(what)
                    kid.seen += 1
                    stack.append([kid, -1])
            elif kind == ">":
                if what == "a":
                    links -= 1
                elif deep:
                    deep -= 1
                else:
                    stack.pop()
            elif kind == "#" and (text := what.strip()):
                stack[-1][0].text(text, links > 0)

    def merge(self, other: Wrapper) -> None:
        """Align another wrapper of the same host with this one."""
        stack = [(self, other)]
        while stack:
            a, b = stack.pop()
            if b.chars:
                a.constant = b.constant if not a.chars else a.constant if a.constant == b.constant else None
            a.seen, a.chars, a.linked = a.seen + b.seen, a.chars + b.chars, a.linked + b.linked
            cursor = -1
            for group in b.groups:
                for tag in group * (1 + (len(group) > 1)):
                    cursor = a.expect(tag, cursor)
            for tag, kid in b.kids.items():
                a.kids[tag].among += kid.among
                a.kids[tag].repeated |= kid.repeated
                stack.append((a.kids[tag], kid))

    def expression(self) -> str:
        """The wrapper as a regular expression: ``?`` optional, ``+`` repeated, ``#`` a text slot."""
        out = [] if not self.chars else [self.constant if self.constant else "#"]
        for group in self.groups:
            each = []
            for tag in group:
                kid = self.kids[tag]
                optional = kid.among < self.seen or len(group) > 1
                mark = ("*" if kid.repeated else "?") if optional else "+" * kid.repeated
                each.append(f"(<{tag}>{kid.expression()}</{tag}>){mark}" if mark else f"<{tag}>{kid.expression()}</{tag}>")
            out.append(f"({''.join(each)})+" if len(group) > 1 else each[0])
        return "".join(out)


def _aside(tag: str) -> bool:
    name, *names = tag.split(".")
    return name in ASIDE or name not in WHOLE and any(n in ASIDE_NAMES for n in names)


def article_paths(wrapper: Wrapper) -> dict[str, bool | None]:
    """Paths into a host's pages where article text begins (True) or ends (False), and those of
    elements that look like boilerplate but hold most of the host's running text (None)."""
    running: dict[int, int] = {}
    whole: dict[int, int] = {}
    spared: set[int] = set()

    def aside(tag: str, w: Wrapper) -> bool:
        return _aside(tag) and id(w) not in spared

    def total(w: Wrapper) -> int:
        """Characters outside links."""
        whole[id(w)] = w.chars - w.linked + sum(map(total, w.kids.values()))
        return whole[id(w)]

    def weigh(w: Wrapper) -> int:
        """Characters outside boilerplate and links."""
        running[id(w)] = w.chars - w.linked + sum([n for t, k in w.kids.items() for n in [weigh(k)] if not aside(t, k)])
        return running[id(w)]

    def marked(w: Wrapper, path: str, wanted) -> list[tuple[int, str, Wrapper]]:
        found = []
        for tag, kid in w.kids.items():
            if not aside(tag, kid):
                at = f"{path}/{tag}"
                found += [(running[id(kid)], at, kid)] if wanted(tag) and running[id(kid)] else marked(kid, at, wanted)
        return found

    kinds = (lambda t: t.split(".")[0] == "article", lambda t: t.split(".")[0] == "main" or "main" in t.split(".")[1:], lambda t: bool(MAIN_NAMES & set(t.split(".")[1:])))
    paths: dict[str, bool | None] = {}
    total(wrapper)
    weigh(wrapper)
    at, node = "", wrapper
    while node.kids:
        tag, node = max(node.kids.items(), key=lambda x: whole[id(x[1])])
        at = f"{at}/{tag}"
        if whole[id(node)] <= 0.5 * whole[id(wrapper)]:
            break
        if _aside(tag):
            # Long comments beside a marked article stay boilerplate.
            if any(sum(f[0] for f in marked(wrapper, "", wanted)) > 0.05 * whole[id(wrapper)] for wanted in kinds):
                break
            spared.add(id(node))
            paths[at] = None
            weigh(wrapper)
    roots: list[tuple[int, str, Wrapper]] = []
    for wanted in kinds:
        found = marked(wrapper, "", wanted)
        if found and sum(f[0] for f in found) > 0.3 * running[id(wrapper)]:
            roots = found
            break
    sure = bool(roots)
    if not roots:
        at, node = "", wrapper
        while True:
            best = max(((running[id(k)], t, k) for t, k in node.kids.items() if not aside(t, k) and t.split(".")[0] in SCOPE | {"html", "tbody", "tr", "center"}), default=(0, "", node), key=lambda x: x[0])
            if best[0] <= 0.6 * running[id(node)]:
                break
            at, node = f"{at}/{best[1]}", best[2]
        roots = [(0, at, node)]

    def shared(w: Wrapper) -> bool:
        """Whether the element has the same text on all pages."""
        return bool(w.constant and not w.kids and w.among >= max(2, min(5, wrapper.seen)) and not w.repeated)

    def constant_text(w: Wrapper) -> int:
        return sum(running[id(k)] if shared(k) else constant_text(k) for t, k in w.kids.items() if not aside(t, k))

    # Pages that are mostly the same text are copies of one article.
    copies = sum(constant_text(node) for *_, node in roots) > 0.5 * sum(running[id(node)] for *_, node in roots)

    def cut(w: Wrapper, path: str) -> None:
        for tag, kid in w.kids.items():
            at = f"{path}/{tag}"
            chars = kid.chars + sum(k.chars for k in kid.kids.values())
            links = kid.linked + sum(k.linked for k in kid.kids.values())
            if aside(tag, kid) or not sure and (links > 0.6 * chars > 0 or shared(kid) and not copies):
                paths[at] = False
            else:
                cut(kid, at)

    for _, at, node in roots:
        paths[at] = True
        cut(node, at)
    return paths


def page_text(page: str, paths: dict[str, bool | None]) -> str:
    """The article's blocks, one per line."""
    inside: list[str] = []
    outside: list[str] = []
    start = paths.get("", False)
    stack: list[tuple[str, bool, bool]] = [("", start, False)]
    for kind, what in tokens(page):
        path, within, dropped = stack[-1]
        if kind == "#":
            if not dropped:
                (inside if within else outside).append(what)
            continue
        tag = what.split(".")[0]
        if tag == "a":
            continue
        if tag not in CONTROLS:
            inside.append("<")
            outside.append("<")
        if kind == "<":
            at = f"{path}/{what}" if len(stack) <= MAX_DEPTH else "deep"
            mark = paths.get(at)
            stack.append((at, within or mark is True, dropped or mark is False or at not in paths and _aside(what)))
        elif kind == ">":
            stack.pop()
    for parts in (inside, outside):
        blocks = (" ".join(html.unescape(b).split()) for b in _blocks(parts))
        if text := "\n".join(b for b in blocks if b):
            return text
    return ""


def _blocks(parts: list[str]) -> Iterator[str]:
    block: list[str] = []
    for p in parts:
        if p == "<":
            if block:
                yield "".join(block)
                block = []
        else:
            block.append(p)
    if block:
        yield "".join(block)


def host_wrappers(pages: DataFrame, page: str = "html") -> DataFrame:
    """One row per host of ``pages`` (column ``_host``): its expression and article paths."""
    partial = "_host string, wrapper string"

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}

        def out():
            rows = [(h, json.dumps(w.packed())) for h, w in held.items()]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["_host", "wrapper"])

        for batch in batches:
            for host, x in zip(batch.column("_host").to_pylist(), batch.column(page)):
                held.setdefault(host, Wrapper()).absorb(x.as_py() or "")
                if len(held) > HELD_HOSTS:
                    yield out()
        yield out()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, whole = None, Wrapper()

        def out():
            row = {"_host": [at], "expression": [whole.expression()], "paths": [json.dumps(article_paths(whole))]}
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for host, x in zip(*(c.to_pylist() for c in batch.columns)):
                if at is not None and host != at:
                    yield out()
                    whole = Wrapper()
                at = host
                whole.merge(Wrapper(*json.loads(x)))
        if at is not None:
            yield out()

    parts = pages.select("_host", page).mapInArrow(infer, partial)
    return parts.repartition("_host").sortWithinPartitions("_host").mapInArrow(align, "_host string, expression string, paths string")


def extract(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the article of each as ``text``.

    Wrappers are joined by host without a hint: Spark sends them to all tasks when
    they are small and splits the pages of large hosts when they are not.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.withColumn("_host", host)
    wrappers = checkpointed(host_wrappers(rows, page)).select("_host", "paths")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[str, bool | None]] = {}
        for batch in batches:
            texts = []
            for x, paths in zip(batch.column(page), batch.column("paths").to_pylist()):
                if paths not in known:
                    if len(known) > HELD_HOSTS:
                        known.clear()
                    known[paths] = json.loads(paths)
                texts.append(page_text(x.as_py() or "", known[paths]))
            yield mapped_columns(batch.drop_columns(["_host", "paths"]), {"text": pa.array(texts, pa.string())})

    kept = [f for f in pages.schema if f.name != "text"]
    joined = rows.join(wrappers, "_host").select("_host", "paths", *[f.name for f in kept])
    return joined.mapInArrow(cut, StructType([*kept, StructField("text", StringType())]))


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = corpus_table(spark, base, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
