"""Main text of web pages by wrappers inferred from the pages of the same host.

A page is a stream of tokens: block-level tags and the text between them. Where a
page names its article, by an <article> or <main> with text, that is the text; menus,
forms, adverts and the like in it are left out.

Other pages are told apart from their template. Pages of a host share one, which is
inferred as a regular expression without alternatives. Groups that repeat side by side
are folded into one repeated group; then all pages are merged into one wrapper by
alignment, where tokens that only some pages have become optional. Every place of the
wrapper counts how many pages have it and which texts stand there. A text that nearly
all of them repeat is part of the template; where texts differ, in a slot or a repeated
group, they are content. The innermost element around nearly all that differs is the
region of the article. To extract a page, its stream is aligned with its host's wrapper;
what lies outside the region and the template's texts are left out.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import materialize

#: Share of the pages with a place that must repeat a text there for it to be template.
REPEATED = 0.9
#: Pages with a place from which on repetition counts.
LEAST_PAGES = 3
#: Share of the text that differs between pages which the region of the article holds.
REGION = 0.9
#: Texts that a place remembers. Of more, the rarest are forgotten, and counts are too low
#: by one in as many pages at most.
KNOWN_TEXTS = 64
#: Places and texts that a task holds before it passes its wrappers on.
HELD = 500_000
#: Largest table filled at once to align two streams.
CELLS = 1 << 22
#: Longest group of tokens recognised as repeating.
LONGEST_GROUP = 12

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S | re.I)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
              "small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base col embed hr input link meta param source track".split())
_OUTSIDE = set("nav header footer aside form button select menu dialog iframe object head".split())
_MAIN = {"article", "main"}
_HEADING = {"header"}
#: Elements that can be the region of an article.
_REGIONS = set("body div section article main td center".split())
#: Open elements that a start tag ends, as far as they are the innermost ones.
_ENDS = dict.fromkeys("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
                      "main menu nav ol p pre section table ul".split(), {"p"}) | {
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"}, "tbody": {"p", "td", "th", "tr", "thead", "tbody"}, "option": {"option"}, "optgroup": {"option", "optgroup"}}
#: Whole class names, ids and roles of what is not part of the text around it.
_MARKS = set("ad ads advert adverts advertisement banner promo sponsor sponsored nav navbar navigation menu sidebar header footer "
             "comment comments cookie cookies notice consent popup modal newsletter share social related breadcrumb breadcrumbs "
             "site-header site-footer main-nav main-menu ad-banner ad-container comment-list comments-area cookie-banner "
             "cookie-notice cookie-consent share-buttons social-share related-posts complementary contentinfo".split())
_NAMED = re.compile(r"(?is)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")


def _marked(attributes: str) -> set[str]:
    return {k for v in _NAMED.findall(attributes) for k in v.strip("\"'").lower().split() if k in _MARKS}


def tokens(page: str) -> list[tuple[str, str, bool, bool]]:
    """(key, text, outside, main) per token of a page; a key is a tag or `#` for
    text. `outside` and `main` say whether it stands in an element that is never
    part of the article, and in one that holds it. What encloses an article says
    nothing about its text; an article within another is judged as part of that.
    Elements whose end tag may be left out end where HTML ends them."""
    out, text = [], []
    # Open elements with what holds for text in them: outside, main, article.
    stack, names = [("", False, False, False)], Counter()
    hidden = None  # a marked inline element: its name, how often it is open, and the elements around it

    def settle() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            out.append(("#", joined, *stack[-1][1:3]))

    def end() -> None:
        name = stack.pop()[0]
        names[name] -= 1
        out.append(("</" + name, "", False, False))

    for m in _TOKEN.finditer(page):
        name = m[3] and m[3].lower()
        if hidden and len(stack) < hidden[2]:
            hidden = None
        if not name:
            if not hidden and (m[0][0] != "<" or m[0] == "<"):
                text.append(html.unescape(m[0]))
            continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            elif hidden:
                if name == hidden[0]:
                    hidden[1] += -1 if m[2] else 1
                    hidden = hidden if hidden[1] else None
            elif not m[2] and _marked(m[4]):
                hidden = [name, 1, len(stack)]
            continue
        settle()
        if m[2]:
            while names[name]:
                end()
                if out[-1][0][2:] == name:
                    break
            continue
        while stack[-1][0] in _ENDS.get(name, ()):
            end()
        if name not in _VOID:
            _, outside, main, article = stack[-1]
            if name in _MAIN and not article:
                outside, main, article = False, True, name == "article"
            else:
                marks = {name} & _OUTSIDE
                if name not in _MAIN | {"body", "html"}:
                    marks |= _marked(m[4])
                # A heading block within the article belongs to it.
                outside = outside or bool(marks) and not (marks == _HEADING and main)
            stack.append((name, outside or hidden is not None, main, article))
            names[name] += 1
        out.append(("<" + name, "", False, False))
    settle()
    return out


def fold(stream: list[tuple]) -> list[tuple]:
    """Fold groups that repeat side by side, shortest first, inner before outer.

    Items are (key, leaves): the key of a repeated group is the tuple of its
    keys after a `+`, its leaves are the places of all its texts.
    """
    for width in range(1, LONGEST_GROUP + 1):
        keys, out, i = [k for k, _ in stream], [], 0
        while i < len(stream):
            group, end = keys[i:i + width], i + width
            while len(group) == width and keys[end:end + width] == group:
                end += width
            if end > i + width:
                out.append((("+", *group), [x for _, leaves in stream[i:end] for x in leaves]))
                i = end
            else:
                out.append(stream[i])
                i += 1
        stream = out
    return stream


def folded(found: list[tuple]) -> list[tuple]:
    """The folded stream of a page's tokens."""
    # The two marks of a text are part of its key: places that differ in them never align.
    return fold([((k, o, m) if k == "#" else k, [i] if k == "#" else []) for i, (k, _, o, m) in enumerate(found)])


def _single(key):
    """A repeated group of one item stands where a single instance of it may."""
    while isinstance(key, tuple) and key[0] == "+" and len(key) == 2:
        key = key[1]
    return key


def _common(one: np.ndarray, other: np.ndarray) -> Iterator[np.ndarray]:
    """Lengths of the longest common subsequence of `one[i:]` and every `other[j:]`, from the last i to the first."""
    row = np.zeros(len(other) + 1, np.int32)
    yield row
    for code in one[::-1]:
        best = row.copy()
        np.maximum(best[:-1], row[1:] + (other == code), out=best[:-1])
        row = np.maximum.accumulate(best[::-1])[::-1]
        yield row


def _pair(one: np.ndarray, other: np.ndarray, i: int, j: int) -> list[tuple[int, int]]:
    """Pairs of a longest common subsequence; i and j are the places of the first items."""
    if not len(one) or not len(other):
        return []
    if len(one) > 1 and len(one) * len(other) > CELLS:
        half = len(one) // 2
        *_, after = _common(one[half:], other)
        *_, before = _common(one[:half][::-1], other[::-1])
        cut = int(np.argmax(before[::-1] + after))
        return _pair(one[:half], other[:cut], i, j) + _pair(one[half:], other[cut:], i + half, j + cut)
    best = list(_common(one, other))[::-1]
    pairs, x, y = [], 0, 0
    while x < len(one) and y < len(other):
        if one[x] == other[y]:
            pairs.append((i + x, j + y))
            x, y = x + 1, y + 1
        elif best[x + 1][y] >= best[x][y + 1]:
            x += 1
        else:
            y += 1
    return pairs


def align(wrapper: list, stream: list) -> list[tuple[int | None, int | None]]:
    """Pair the items of two folded streams in order; None where one has no partner."""
    codes: dict = {}
    one, other = ([codes.setdefault(_single(k), len(codes)) for k in keys] for keys in (wrapper, stream))
    head, tail, short = 0, 0, min(len(one), len(other))
    while head < short and one[head] == other[head]:
        head += 1
    while tail < short - head and one[-1 - tail] == other[-1 - tail]:
        tail += 1
    middle = _pair(np.array(one[head:len(one) - tail]), np.array(other[head:len(other) - tail]), head, head)
    ends = [(len(one) - k, len(other) - k) for k in range(tail, -1, -1)]
    pairs, i, j = [(k, k) for k in range(head)], head, head
    for x, y in middle + ends:
        pairs += [(k, None) for k in range(i, x)] + [(None, k) for k in range(j, y)] + [(x, y)]
        i, j = x + 1, y + 1
    return pairs[:-1]


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def partial(page: str) -> tuple[int, list]:
    """The wrapper of one page: the number of pages and, per place, its key, the
    pages that have it, the texts seen there, the pages with each text and all their characters."""
    found = tokens(page)
    stream = folded(found)
    said = [{_digest(found[x][1]): 1 for x in leaves if not found[x][2]} for _, leaves in stream]
    size = [sum(len(found[x][1]) for x in leaves if not found[x][2]) for _, leaves in stream]
    return 1, [(key, 1, len(texts), texts, chars) for (key, _), texts, chars in zip(stream, said, size)]


def merge(one: tuple[int, list], other: tuple[int, list]) -> tuple[int, list]:
    """The wrapper of the pages of both wrappers."""
    (n, left), (m, right) = one, other
    merged = []
    for i, j in align([x[0] for x in left], [x[0] for x in right]):
        if i is None or j is None:
            merged.append(right[j] if i is None else left[i])
            continue
        (key, pages, texts, said, chars), (key2, pages2, texts2, said2, chars2) = left[i], right[j]
        said = said | {t: c + said.get(t, 0) for t, c in said2.items()}
        room = KNOWN_TEXTS * max(1, -(-(texts + texts2) // (pages + pages2)))
        if len(said) > room:
            rare = sorted(said.values())[-room - 1]
            said = {t: c - rare for t, c in said.items() if c > rare}
        merged.append((key2 if key == _single(key2) else key, pages + pages2, texts + texts2, said, chars + chars2))
    return n + m, merged


def region(places: list[dict]) -> list[int] | None:
    """First and last place of the innermost element that holds nearly all text that differs between pages."""
    before = np.concatenate([[0], np.cumsum([p["chars"] if p["slot"] else 0 for p in places])])
    best, start = None, []
    for j, place in enumerate(places):
        key = place["key"]
        if isinstance(key, str) and key.startswith("</"):
            while start and places[start[-1]]["key"][1:] != key[2:]:
                start.pop()
            if start:
                i = start.pop()
                # Inner elements end first.
                if best is None and key[2:] in _REGIONS and before[j] - before[i] >= REGION * before[-1] > 0:
                    best = [i, j]
        elif isinstance(key, str) and key[1:] not in _VOID:
            start.append(j)
    return best


def settle(wrapper: tuple[int, list]) -> list[dict]:
    """The places of a wrapper with `key`, `optional`, `slot` (texts differ
    between pages), `chars` and `template`, the digests of the texts that belong to it."""
    total, found = wrapper
    places = []
    for key, pages, texts, said, chars in found:
        least = (REPEATED - 1 / KNOWN_TEXTS) * pages
        fixed = {t: c for t, c in said.items() if pages >= LEAST_PAGES and c >= least}
        places.append({"key": key, "optional": pages < total, "slot": texts > sum(fixed.values()), "chars": chars, "template": sorted(fixed)})
    if not any(p["slot"] for p in places):
        # Where nothing differs, the pages are copies of one text, which is no template.
        for place in places:
            place["template"] = []
    return places


def infer(pages: list[str]) -> list[dict]:
    """The wrapper of pages that share a template, see `settle`."""
    return settle(reduce(merge, map(partial, pages), (0, [])))


def _keyed(value):
    return tuple(map(_keyed, value)) if isinstance(value, list) else value


@lru_cache(maxsize=256)
def _loaded(wrapper: str) -> tuple[list, list[set], list[int] | None]:
    places, inside = json.loads(wrapper)
    return [_keyed(k) for k, _ in places], [set(t) for _, t in places], inside


def _main(found: list[tuple]) -> list[int]:
    """Places of the texts that a page itself puts into its article."""
    return [x for x, (key, _, outside, main) in enumerate(found) if key == "#" and main and not outside]


def extract(page: str | None, wrapper: str | None) -> str:
    """The page's main text: its blocks in order, with an empty line between them."""
    if not page:
        return ""
    found = tokens(page)
    kept = _main(found)
    if not kept:
        kept = [x for x, (key, _, outside, _) in enumerate(found) if key == "#" and not outside]
        if kept and wrapper:
            kept = _without_template(found, kept, *_loaded(wrapper))
    return "\n\n".join(found[x][1] for x in kept)


def _without_template(found: list[tuple], kept: list[int], keys: list, template: list[set], inside: list[int] | None) -> list[int]:
    stream = folded(found)
    pairs = [(i, j) for i, j in align(keys, [k for k, _ in stream]) if i is not None and j is not None]
    dropped = {x for i, j in pairs for x in stream[j][1] if template[i] and _digest(found[x][1]) in template[i]}
    ends = [j for i, j in pairs if inside and i in inside]
    if len(ends) == 2:
        dropped |= {x for j, (_, leaves) in enumerate(stream) for x in leaves if not ends[0] < j < ends[1]}
    return [x for x in kept if x not in dropped]


def _of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the pages that a task reads, by host."""
    runs: dict[str, list] = {}
    held = 0

    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "host": pa.array(list(runs), pa.string()),
            "wrapper": pa.array([json.dumps(reduce(merge, r)) for r in runs.values()], pa.string())})

    for batch in batches:
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            run, new = runs.setdefault(host, []), partial(page)
            held += sum(1 + texts for _, _, texts, *_ in new[1])
            # Wrappers of about as many pages are merged, so that large ones are aligned rarely.
            while run and run[-1][0] <= new[0]:
                new = merge(run.pop(), new)
            run.append(new)
            if held > HELD:
                yield passed_on()
                runs.clear()
                held = 0
    yield passed_on()


def _merged(group: pa.Table) -> tuple[int, list]:
    read = ((n, [(_keyed(k), *rest) for k, *rest in places]) for n, places in map(json.loads, group["wrapper"].to_pylist()))
    return reduce(merge, read)


def wrappers(pages: DataFrame, host: Column, html_column: str = "html") -> DataFrame:
    """(host, wrapper) inferred from all pages of each host. Pages stay where they are read, only wrappers are shuffled."""
    rows = pages.select(host.alias("host"), F.col(html_column).alias("html")).where("html is not null")
    found = rows.mapInArrow(_of_task, "host string, wrapper string")

    def of_part(group: pa.Table) -> pa.Table:
        return pa.table({"host": group["host"].slice(0, 1), "wrapper": pa.array([json.dumps(_merged(group))])})

    def of_host(group: pa.Table) -> pa.Table:
        places = settle(_merged(group))
        known = json.dumps([[(p["key"], p["template"]) for p in places], region(places)])
        return pa.table({"host": group["host"].slice(0, 1), "wrapper": pa.array([known], pa.string())})

    # A host that every task has seen is merged in parts first.
    parts = found.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(32)).alias("part")).applyInArrow(
        of_part, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(of_host, "host string, wrapper string")


def main_text(pages: DataFrame, host: Column, id_column: str = "page_id", url_column: str = "url",
              html_column: str = "html") -> DataFrame:
    """(id, url, text) per row. Pages without HTML have an empty text; pages
    without a host share one wrapper. Malformed pages are read as far as they go."""
    known = materialize(wrappers(pages, host, html_column), "wrappers")

    @F.arrow_udf("string")
    def text(found: pa.Array, by: pa.Array) -> pa.Array:
        return pa.array([extract(p, w) for p, w in zip(found.to_pylist(), by.to_pylist())], pa.string())

    rows = pages.select(host.alias("host"), F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.col(html_column).alias("html"))
    return rows.join(known, "host", "left").select("id", "url", text("html", "wrapper").alias("text"))
