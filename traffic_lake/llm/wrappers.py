"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over a host's pages:
container tags, constant texts, slots for texts that vary, optional groups and
repeated groups.  It starts as one page's tokens and is aligned with those of every
other page of the host; what only one side has becomes optional, and equal groups in
a row become one repeated group.  A text can only be constant if nearly all pages of
the host have it in the same containers, so all others are slots from the start.  Structures are folded before they are compared,
so a host has few distinct ones, and partial wrappers of slices of a host are
aligned with each other, so no task sees all pages of a large host.

The wrapper also sums how much varying text each container holds.  A page is matched
against its host's wrapper, and its main text is what fills slots in the host's
article container: the element marked as article or main where there is one, else the
innermost container with most of the text.  A page without that container is
searched for its own.  Constant texts help to find the container; inside it they
stay, since articles of one kind share headings.  Menus, headers of the site, footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments are left out
wherever they stand.  Null html gives an empty text; pages whose url has no host share one wrapper.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from itertools import groupby

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored, text_slices

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|button|svg|iframe|object|title"
#: Attributes of an element; a quote opens a value only after an equals sign.
ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<svg\b[^>]*/>|<({HIDDEN})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})>|<[/!?][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
CONTAINERS = {"body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table", "dialog", "menu", "figure"}
#: Elements inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold the article, whatever their class says.
WHOLE = {"body", "main", "article"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
#: Words in class, id or role that mark a container as not part of the article.
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|gdpr|masthead|modal|nav|navbar"
    r"|newsletter|popup|promo\w*|sidebar|sponsor\w*|subscribe|toolbar|widget"
)
#: Such words that articles also have sections about.
TOPIC_WORD = re.compile(r"banner|menu|navigation|notices?|related|repl(?:y|ies)|search|share|sharing|social")
#: Words that say nothing about what a container holds.
PART_WORD = re.compile(
    r"\w*\d\w*|area|articles?|bar|block|bottom|box|buttons?|container|content|entry|form|group|icons?|inner|items?|left|links?|list|main"
    r"|page|panel|posts?|primary|right|row|secondary|section|site|stories|text|top|wrap(?:per)?|"
)
#: Names of containers that hold what readers wrote.
COMMENTS = re.compile(
    r"(?:(?:article|blog|fb|page|post|reader|site|user)s?[_-])?comments?(?:[_-]?(?:area|block|body|box|container|content|form|list|section|thread|wrap(?:per)?))?|disqus(?:[_-]thread)?|respond",
    re.IGNORECASE,
)
MAIN_WORDS = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story)(?:$|[\s_-])", re.IGNORECASE)
#: A class of containers with a whole article, its headline included.
STORY = re.compile(r"\.(?:article|blog-post|entry|hentry|post|story)(?:\.|$)", re.IGNORECASE)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: An id that names a part of the layout and not a single page.
LAYOUT_ID = re.compile(r"(?:(?:article|body|content|entry|inner|main|page|post|primary|site|story|text|the|wrap(?:per)?)(?:[_-]|$))+", re.IGNORECASE)
#: Words of a class that differ from page to page.
PAGE_WORD = re.compile(r".*\d|(?:author|category|format|status|tag|term)-", re.IGNORECASE)
SLOT = "#text"
#: A constant text stands on so many different pages at least, and on this share of the host's.
FEWEST, SHARE = 3, 0.9
#: Slices of a host that are aligned on their own first.
SLICES = 32


def container_name(name: str, marks: list[tuple[str, str]]) -> str:
    """The element with those words of its class, id and role that all pages of a host share."""
    words = {word for kind, value in marks for word in value.split() if not PAGE_WORD.match(word) and (kind != "id" or LAYOUT_ID.fullmatch(word))}
    return ".".join([name, *sorted(words)]) if name not in WHOLE else name


def aside_signs(marks: list[tuple[str, str]], in_article: bool) -> tuple[bool, bool]:
    """Whether class, id or role name something beside the article, and whether they may instead name a section of it.

    A section about a subject ("related-work") shows two of three signs: a word that is
    also a subject, further words that tell one, and an id inside an article.
    """
    found = [
        (kind == "id" and in_article, [word for word in words if ASIDE_WORD.fullmatch(word)], [word for word in words if TOPIC_WORD.fullmatch(word)], words)
        for kind, value in marks
        for words in [re.split("[_-]+", token.lower()) for token in value.split()]
    ]
    clear = [
        anchor + (not aside) + any(not PART_WORD.fullmatch(word) for word in words if word not in aside and word not in topics) < 2
        for anchor, aside, topics, words in found
        if aside or topics
    ]
    return bool(clear), not any(clear)


def blocks(html: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """(path of containers, text, whether it is left out) of each block of text of a page.

    Words like "sidebar" in a class also name layouts ("no-sidebar"), so they say
    nothing about body, main, article or a container with most of the page's text.
    Where they may name a section of the article, it is left out only if half of its text is links.
    Reader comments are left out however long they are.
    """
    path: list[tuple[str, str, bool, tuple[int, ...]]] = []
    text: list[str] = []
    found: list[tuple[tuple[str, ...], str, bool, tuple[int, ...]]] = []
    held: list[list[int]] = []  # text in each marked container, text of links there, and whether links decide
    link, linked = False, 0

    def block() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            out, marked = path[-1][2:] if path else (False, ())
            found.append((tuple(sign for _, sign, _, _ in path), words, out, marked))
            for container in () if out else marked:
                held[container][0] += len(words)
                held[container][1] += min(linked, len(words))
        linked = 0

    for match in TOKEN.finditer(html):
        closing, name, attributes, plain = match.group(2, 3, 4, 5)
        if plain is not None:
            text.append(plain)
            linked += len(plain) if link else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            link = not closing if name == "a" else link
            continue
        if name == "br":
            text.append(" ")
            continue
        block()
        if closing:
            if any(own == name for own, _, _, _ in path):
                while path.pop()[0] != name:
                    pass
        elif (name in CONTAINERS or name in ("head", "li", "td", "p", "h1", "blockquote") and NAMES.search(attributes)) and name not in VOID:
            marks = [(kind.lower(), "".join(values)) for kind, *values in NAMES.findall(attributes)]
            # A header inside the article holds its headline, one outside the site's.
            site = name == "header" and not any(own in ("article", "main") for own, _, _, _ in path)
            comments = name not in ("body", "main") and any(COMMENTS.fullmatch(token) for _, value in marks for token in value.split())
            out, marked = path[-1][2:] if path else (False, ())
            beside, unsure = aside_signs(marks, any(own == "article" for own, _, _, _ in path))
            if beside and name not in WHOLE:
                marked = (*marked, len(held))
                held.append([0, 0, unsure])
            if name == "p":
                while path and path[-1][0] == "p":
                    path.pop()
            path.append((name, container_name(name, marks), out or name in ASIDE or site or comments, marked))
    block()
    total = sum(len(words) for _, words, out, _ in found if not out)
    beside = [2 * size <= total and (not unsure or 2 * links >= size) for size, links, unsure in held]
    return [(signs, words, out or any(beside[container] for container in marked)) for signs, words, out, marked in found]


def folded(tokens: list[str]) -> list[str]:
    """Tokens with groups in a row that are equal made one repeated group, innermost first."""
    out: list[str] = []
    for token in tokens:
        out.append(token)
        for size in range(1, min(len(out) // 2, 64) + 1):
            if out[-size:] == out[-2 * size : -size]:
                group = out[-size:]
                if group[0] != "(" or group[-1] not in (")+", ")?"):
                    group = ["(", *group, ")+"] if _balanced(group) else None
                if group is not None:
                    out[-2 * size :] = group
                break
            if out[-1] != ")+" and size > 1 and out[-size - 1] == ")+" and out[-size:] == _last_group(out[:-size]):
                del out[-size:]
                break
        if len(out) > 2 and out[-2] == ")+" and _last_group(out[:-1]) == [out[-1]]:
            out.pop()
    return out


def _last_group(tokens: list[str]) -> list[str]:
    """Content of the repeated group that ends ``tokens``."""
    depth = 0
    for at in range(len(tokens) - 1, -1, -1):
        depth += (tokens[at] in (")+", ")?")) - (tokens[at] == "(")
        if not depth:
            return tokens[at + 1 : -1]
    return []


def _balanced(tokens: list[str]) -> bool:
    """Whether every container and group opened in ``tokens`` also ends there."""
    depth = 0
    for token in tokens:
        depth += (token == "(" or token.startswith("<") and not token.startswith("</")) - (token in (")+", ")?") or token.startswith("</"))
        if depth < 0:
            return False
    return not depth


def text_keys(found: list[tuple[tuple[str, ...], str, bool]]) -> list[int | None]:
    """A hash of each text and its containers; None for what is left out anyway."""
    return [None if out else int.from_bytes(xxhash.xxh64_digest("\n".join([*path, text])), "big", signed=True) for path, text, out in found]


def structure(found: list[tuple[tuple[str, ...], str, bool]], constants: Collection[int] = ()) -> list[str]:
    """Folded tokens of a page: container starts and ends around constant texts and slots."""
    tokens: list[str] = []
    before: tuple[str, ...] = ()
    for (path, _, _), key in zip(found, text_keys(found)):
        same = 0
        while same < min(len(path), len(before)) and path[same] == before[same]:
            same += 1
        tokens += [f"</{name}>" for name in reversed(before[same:])] + [f"<{name}>" for name in path[same:]]
        if key in constants:
            tokens.append(f"={key}")
        elif not tokens or tokens[-1] != SLOT:
            tokens.append(SLOT)
        before = path
    return folded(tokens + [f"</{name}>" for name in reversed(before)])


def aligned(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper extended so that it also covers ``other``: mismatches become optional groups."""
    if wrapper == other:
        return wrapper
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, other, autojunk=False).get_opcodes():
        if kind == "equal":
            out += wrapper[a:b]
            continue
        for part in (wrapper[a:b], other[c:d]):
            if part and _balanced(part) and not (part[0] == "(" and part[-1] == ")?"):
                part = ["(", *part, ")?"]
            out += part
    return folded(out)


def merged(wrappers: Iterable[list[str]], masses: Iterable[dict[str, int]]) -> tuple[list[str], Counter]:
    """One wrapper for several, and the summed text of each container."""
    whole, total = None, Counter()
    for wrapper in sorted(wrappers, key=lambda tokens: (len(tokens), tokens)):
        whole = wrapper if whole is None else aligned(whole, wrapper)
    for mass in masses:
        total.update(mass)
    return whole or [], total


def constant_texts(wrapper: list[str]) -> tuple[list[int], list[int]]:
    """Constant texts of a wrapper in their order, and those that may come any number of times."""
    once, often, groups = [], [], []
    for token in reversed(wrapper):
        if token in (")+", ")?"):
            groups.append(token)
        elif token == "(":
            groups.pop()
        elif token.startswith("="):
            (often if ")+" in groups else once).append(int(token[1:]))
    return once[::-1], often


def matched(keys: list[int | None], once: list[int], often: Collection[int]) -> set[int]:
    """Places of the texts of a page that a wrapper's constant texts match, in the wrapper's order."""
    known = set(once)
    runs = [(key, [at for at, _ in run]) for key, run in groupby(((at, key) for at, key in enumerate(keys) if key in known), lambda pair: pair[1])]
    own = [key for key, _ in runs]
    pairs = [(0, 0, len(own))] if own == once else SequenceMatcher(None, once, own, autojunk=False).get_matching_blocks()
    return {at for _, start, size in pairs for _, run in runs[start : start + size] for at in run} | {at for at, key in enumerate(keys) if key in often}


def article_container(mass: dict[str, int]) -> str:
    """Path, joined by blanks, of the container that holds the articles, given the text directly in each."""
    total = sum(mass.values())
    if not total:
        return ""
    held: Counter = Counter()
    for path, size in mass.items():
        names = path.split(" ") if path else []
        for end in range(len(names) + 1):
            held[" ".join(names[:end])] += size
    marked = [p for p in held if p and re.match(r"(?:article|main)(?:\.|$)", p.split(" ")[-1])]
    marked = marked or [p for p in held if p and MAIN_WORDS.search(p.split(" ")[-1].replace(".", " "))]
    large = [p for p in marked if 2 * held[p] >= max(held[m] for m in marked)] or [p for p in held if 2 * held[p] > total]
    chosen = max(large, key=lambda p: (p.count(" "), held[p], p)) if large else ""
    names = chosen.split(" ")
    # The headline may stand beside the element with the body of the article.
    return next((" ".join(names[: end + 1]) for end, name in enumerate(names) if STORY.search(name)), chosen)


def repeated_texts(pages: DataFrame) -> DataFrame:
    """(host, constants): the texts that nearly all different pages of a host have in the same containers."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            keys = [[key for key in text_keys(blocks(html or "")) if key is not None] for html in batch.column("html").to_pylist()]
            same = [xxhash.xxh64_hexdigest(json.dumps(own)) for own in keys]
            texts = pa.array([sorted(set(own)) for own in keys], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(same, pa.string()), texts], ["host", "page", "texts"])

    # Copies of a page count once, or their article would look constant.
    different = pages.select("host", "html").mapInArrow(keyed, "host string, page string, texts array<long>").groupBy("host", "page").agg(F.first("texts").alias("texts"))
    # A null stands for the page itself, so that one count gives both pages and texts.
    texts = different.select("host", F.explode(F.concat("texts", F.array(F.lit(None).cast("long")))).alias("text"))
    counts = stored(texts.groupBy("host", "text").count().where(F.col("count") >= FEWEST), "repeated-texts")
    total = counts.where("text is null").select("host", F.col("count").alias("pages"))
    constant = counts.where("text is not null").join(total, "host").where(F.col("count") >= SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("constants"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, container, template) for every host of ``pages`` (host, html); the template is the wrapper's constant texts."""

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            seen: dict[tuple[str, str], Counter] = {}
            for host, html, constants in zip(*(batch.column(name).to_pylist() for name in ("host", "html", "constants"))):
                found, constants = blocks(html or ""), set(constants or ())
                mass = seen.setdefault((host, json.dumps(structure(found, constants))), Counter())
                for (path, text, out), key in zip(found, text_keys(found)):
                    if not out and key not in constants:
                        mass[" ".join(path)] += len(text)
            rows = [(host, wrapper, json.dumps(mass)) for (host, wrapper), mass in seen.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in range(3)], ["host", "wrapper", "mass"])

    def align(rows: pd.DataFrame) -> pd.DataFrame:
        distinct = map(json.loads, set(rows["wrapper"]))
        wrapper, mass = merged(distinct, map(json.loads, rows["mass"]))
        return pd.DataFrame({"host": rows["host"][:1], "wrapper": json.dumps(wrapper), "mass": json.dumps(mass)})

    schema = "host string, wrapper string, mass string"
    known = pages.select("host", "html").join(stored(repeated_texts(pages), "constant-texts"), "host", "left")
    parts = known.mapInArrow(fold, schema).withColumn("slice", F.pmod(F.xxhash64("wrapper"), F.lit(SLICES)))
    whole = parts.groupBy("host", "slice").applyInPandas(align, schema).groupBy("host").applyInPandas(align, schema)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article_container(json.loads(mass)) for mass in batch.column("mass").to_pylist()]
            templates = [json.dumps(constant_texts(json.loads(wrapper))) for wrapper in batch.column("wrapper").to_pylist()]
            columns = [batch.column("host"), batch.column("wrapper"), pa.array(found, pa.string()), pa.array(templates, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "wrapper", "container", "template"])

    return whole.mapInArrow(choose, "host string, wrapper string, container string, template string")


@lru_cache(maxsize=1024)
def _template(text: str) -> tuple[list[int], frozenset[int]]:
    once, often = json.loads(text)
    return once, frozenset(often)


def main_text(html: str, container: str, template: str = "[[], []]") -> str:
    """Texts of a page inside its host's article container.

    A page without that container has its own where most of the text that fills slots of
    the wrapper stands; if no container holds most of it, all text in slots is returned.
    """
    found = blocks(html)
    constant = matched(text_keys(found), *_template(template))
    shown = [(" ".join(path), text, at not in constant) for at, (path, text, out) in enumerate(found) if not out]

    def inside(container: str) -> list[str]:
        return [text for path, text, _ in shown if f"{path} ".startswith(f"{container} ")] if container else []

    own = inside(container)
    if not own:
        mass: Counter = Counter()
        for path, text, varies in shown:
            mass[path] += len(text) * varies
        own = inside(article_container(mass))
    return " ".join(own or [text for _, text, varies in shown if varies] or [text for _, text, _ in shown])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(infer_wrappers(hosted), "wrappers").select("host", "container", "template")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = zip(*(batch.column(name).to_pylist() for name in ("html", "container", "template")))
            texts = [main_text(html or "", container or "", template or "[[], []]") for html, container, template in rows]
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "container", "template").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
