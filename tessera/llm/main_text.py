"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

A page is cut into leaf blocks, the stretches of text between block-level tags. Each block is
described by the tags around it, by telling words in their class, id and role attributes, and
by its text. The field weighs these features together with the label of the block before; it
is trained on labelled pages, and the most likely labelling of a page is found by Viterbi's
method. The labelled pages are composed from the usual parts of articles and of what surrounds
them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Tags that end a block. Others stand inside the text of a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html iframe label legend li main menu nav ol optgroup option p pre "
    "section select summary table tbody td textarea tfoot th thead title tr ul".split())
# Elements whose content is not text of the page.
RAW_TAGS = frozenset("script style noscript template svg math object iframe noframes noembed".split())
EMPTY_TAGS = frozenset("hr".split())
# A start tag closes an open element of these, as the end tag may be left out.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
          "tr": {"td", "th", "tr"}, "option": {"option"}, "body": {"head", "title"}}
CLOSES_PARAGRAPH = BLOCK_TAGS - {"button", "label", "option", "select", "textarea"}
SCOPES = frozenset("table td th ul ol dl article section div body aside nav footer header form".split())
# Words in class, id and role attributes that tell what an element is for.
TELLING = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner comment comments reply replies "
    "respond discussion sidebar side widget menu nav navigation navbar breadcrumb breadcrumbs footer header masthead "
    "cookie cookies consent notice notification alert popup modal newsletter subscribe signup login search form related "
    "recommended share social tags meta content article post entry story main text body".split())
# Elements deeper than this count as children of the last one above.
MOST_DEPTH = 512
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_OTHER = re.compile(r"<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<", re.S)
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+""")
_QUOTED = re.compile(r"""'[^']*'|"[^"]*\"""")
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _marks(attributes: str) -> tuple[str, ...]:
    words = re.findall(r"[a-z]+", " ".join("".join(m) for m in _MARK.findall(attributes)).lower())
    return tuple(sorted({w for w in words if w in TELLING}))


class _TagEnds:
    """Finds where tags end. A tag that never ends makes others up to where its search gave up endless,
    too, unless they stand in its quotes; so a page is searched a few times at most."""

    def __init__(self, page: str):
        self.page = page
        self.endless: list[tuple[int, list[int]]] = []

    def find(self, at: int) -> int | None:
        for stop, quotes in self.endless:
            if at <= stop and bisect_right(quotes, at) % 2 == 0:
                return None
        stop = _ATTRIBUTES.match(self.page, at).end()
        if self.page[stop:stop + 1] == ">":
            return stop
        self.endless.append((stop, [place for m in _QUOTED.finditer(self.page, at, stop) for place in (m.start() + 1, m.end())]))
        return None


def leaf_blocks(page: str | None) -> list[tuple[str, tuple, float]]:
    """The non-empty blocks of a page in order: text, the elements around it from the outside
    in (each a tag and its telling words), and the share of the text that is linked."""
    page = page or ""
    out: list[tuple[str, tuple, float]] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                out.append((text, tuple(open_tags), min(1.0, linked / len(text))))
            held.clear()
        linked = 0

    ends = _TagEnds(page)
    while at < len(page):
        match = _TAG.match(page, at)
        end = ends.find(match.end()) if match else None
        if end is None:
            piece = _OTHER.match(page, at)[0]
            at += len(piece)
            if piece[0] != "<" or piece == "<":
                held.append(piece)
                linked += len(piece) * in_link
            continue
        closing, tag, attributes = match[1], match[2].lower(), page[match.end():end]
        at = end + 1
        if tag in RAW_TAGS:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            held.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag not in BLOCK_TAGS:
            if tag in ("br", "img", "input", "wbr"):
                held.append(" " if tag != "wbr" else "")
        else:
            end_block()
            if closing:
                for i in range(len(open_tags) - 1, -1, -1):
                    if open_tags[i][0] == tag:
                        del open_tags[i:]
                        break
            else:
                closes = CLOSES.get(tag, frozenset())
                for i in range(len(open_tags) - 1, -1, -1):
                    name = open_tags[i][0]
                    if name in closes or name == "p" and tag in CLOSES_PARAGRAPH:
                        del open_tags[i:]
                    elif name in SCOPES:
                        break
                if tag not in EMPTY_TAGS and len(open_tags) < MOST_DEPTH:
                    open_tags.append((tag, _marks(attributes) if attributes else ()))
    end_block()
    return out


def path_features(path: tuple) -> set[str]:
    """What the elements around a block say: every tag and telling word, and the innermost tag."""
    found = {f"in {tag}" for tag, _ in path} | {f"marked {w}" for _, words in path for w in words}
    return found | {f"is {path[-1][0]}"} if path else found


def text_features(text: str, linked: float) -> tuple[str, ...]:
    length = "long" if len(text) > 200 else "medium" if len(text) > 60 else "short"
    return (length, "linked" if linked > 0.5 else "plain", "sentence" if text[-1] in ".!?\"'”»:" else "open",
            "rights" if "©" in text or "(c)" in text.lower() else "free")


class BlockField:
    """A linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self, pages: list[tuple[list, list[int]]], steps: int = 250, decay: float = 0.002):
        features = [[path_features(p) | set(text_features(t, share)) for t, p, share in blocks] for blocks, _ in pages]
        names = {n: i for i, n in enumerate(sorted({n for page in features for f in page for n in f}))}
        rows, longest = len(pages), max(len(b) for b, _ in pages)
        x = np.zeros((rows, longest, len(names)))
        y, real = np.zeros((rows, longest), int), np.zeros((rows, longest), bool)
        for i, (page, (_, labels)) in enumerate(zip(features, pages, strict=True)):
            y[i, :len(labels)], real[i, :len(labels)] = labels, True
            for j, found in enumerate(page):
                x[i, j, [names[n] for n in found]] = 1
        weights, steps_between = np.zeros(len(names)), np.zeros((2, 2))
        moved = [np.zeros_like(weights), np.zeros_like(steps_between)]
        both = real[:, 1:]
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (y[:, :-1][both], y[:, 1:][both]), 1)
        for _ in range(steps):
            node, edge = self._expected(x @ weights, steps_between, real)
            slopes = [np.einsum("ij,ijk->k", (y - node) * real, x) / rows - decay * weights,
                      (pairs - edge) / rows - decay * steps_between]
            for value, slope, speed in zip((weights, steps_between), slopes, moved, strict=True):
                speed *= 0.9
                speed += 0.1 * slope
                value += speed
        self.weights = dict(zip(names, weights.tolist(), strict=True))
        self.between = steps_between.tolist()
        self.paths: dict[tuple, float] = {}

    @staticmethod
    def _expected(score: np.ndarray, between: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 at each block and expected pairs of neighbouring labels."""
        n, length = score.shape
        own = np.exp(np.stack([np.zeros_like(score), np.clip(score, -30, 30)], -1))
        own /= own.sum(-1, keepdims=True)
        step = np.exp(between)
        ahead, behind = np.ones((n, length, 2)), np.ones((n, length, 2))
        ahead[:, 0] = own[:, 0]
        for j in range(1, length):
            ahead[:, j] = (ahead[:, j - 1] @ step) * own[:, j]
            ahead[:, j] /= ahead[:, j].sum(-1, keepdims=True)
        for j in range(length - 2, -1, -1):
            passed = (own[:, j + 1] * behind[:, j + 1]) @ step.T
            behind[:, j] = np.where(real[:, j + 1, None], passed / passed.sum(-1, keepdims=True), 1)
        node = ahead * behind
        node /= node.sum(-1, keepdims=True)
        edge = ahead[:, :-1, :, None] * step * (own[:, 1:] * behind[:, 1:])[:, :, None, :]
        edge /= edge.sum((-1, -2), keepdims=True)
        return node[..., 1], (edge * real[:, 1:, None, None]).sum((0, 1))

    def decode(self, blocks: list[tuple[str, tuple, float]]) -> list[int]:
        """The most likely labels of a page's blocks."""
        if not blocks:
            return []
        (stay, enter), (leave, remain) = self.between
        other = main = 0.0
        back = []
        for n, (text, path, linked) in enumerate(blocks):
            score = self.paths.get(path)
            if score is None:
                score = sum(self.weights.get(f, 0.0) for f in path_features(path))
                if len(self.paths) < 100_000:
                    self.paths[path] = score
            for f in text_features(text, linked):
                score += self.weights.get(f, 0.0)
            if n:
                to_other, to_main = main + leave > other + stay, main + remain >= other + enter
                other, main = (main + leave if to_other else other + stay), (main + remain if to_main else other + enter)
                back.append((to_other, to_main))
            main += score
        labels = [int(main > other)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def labelled_pages(count: int = 300, seed: int = 3) -> list[tuple[list, list[int]]]:
    """Composed pages with a label for each block: an article in one of the usual containers,
    with menus, headers, notices, adverts, forms, comments and footers around and within it."""
    rng = np.random.default_rng(seed)
    kept, dropped = "\ue000", "\ue001"  # mark the blocks' labels; taken out again below

    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    def say(mark: str, least: int, most: int, end: str = ".") -> str:
        sizes = rng.integers(2, 9, rng.integers(least, most + 1))
        return mark + " ".join("".join(map(chr, rng.integers(97, 123, n))) for n in sizes) + end

    def links(least: int = 2, most: int = 7) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{say(dropped, 1, 3, pick("", "", "."))}</a></li>'
                                for _ in range(rng.integers(least, most))) + "</ul>"

    def other() -> str:
        lines = "".join(f"<p>{say(dropped, 3, 40)}</p>" for _ in range(rng.integers(1, 4)))
        plain = say(dropped, 2, 40, pick(".", ""))
        kind = pick("ad", "ads", "advert", "sponsored", "promo", "banner", "cookie notice", "consent", "popup", "newsletter",
                    "related", "share", "social", "sidebar", "widget", "comments", "comment", "replies", "menu", "alert")
        return pick(f'<div class="{kind}">{plain}</div>', f'<div class="{kind}">{lines}</div>',
                    f'<section id="{kind}"><h3>{say(dropped, 1, 4, "")}</h3>{lines}</section>',
                    f'<div class="{kind}">{links()}</div>', f"<aside>{plain}</aside>", f"<aside>{lines}{links()}</aside>",
                    f"<nav>{links()}</nav>", f"<form><label>{say(dropped, 1, 3, '')}</label><button>{say(dropped, 1, 2, '')}"
                    "</button></form>", f'<form><p>{say(dropped, 3, 15)}</p><select><option>{say(dropped, 1, 2, "")}</select></form>')

    def part() -> str:
        text = say(kept, 1, pick_length(), pick(".", ".", ".", "", "!"))
        return pick(*[f"<p>{text}</p>"] * 6, f"<h2>{say(kept, 1, 8, '')}</h2>", f"<ul><li>{text}</li><li>{say(kept, 1, 9)}</li></ul>",
                    f"<blockquote>{text}</blockquote>", f"<pre>{text}</pre>", f"<table><tr><td>{text}</td><td>{say(kept, 1, 4, '')}</td></tr></table>",
                    f'<p><a href="#">{text}</a></p>', f"<figure><figcaption>{text}</figcaption></figure>", f"<div>{text}</div>")

    def pick_length() -> int:
        return int(rng.choice([3, 15, 60, 120]))

    out = []
    for _ in range(count):
        body = [f"<h1>{say(kept, 1, 12, pick('', '.'))}</h1>"]
        for _ in range(rng.integers(0, 8)):
            body.append(part() if rng.random() < 0.85 else other())
        opening, closing = [("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
                            ('<div class="content">', "</div>"), ('<div id="post">', "</div>"), ('<div class="entry story">', "</div>")][rng.integers(7)]
        page = [f"<head><title>{say(dropped, 1, 12, pick('', '.'))}</title></head><body>"]
        page += [pick(f"<nav>{links()}</nav>", f"<header><p>{say(dropped, 1, 8, '')}</p><nav>{links()}</nav></header>",
                      f'<div class="header">{say(dropped, 1, 8)}</div>', f'<div class="menu">{links()}</div>')]
        page += [other() for _ in range(rng.integers(0, 3))] + [opening, *body, closing] + [other() for _ in range(rng.integers(0, 3))]
        page.append(pick(f"<footer>{say(dropped + '&copy; ', 2, 30)}</footer>", f"<footer><p>{say(dropped, 2, 30)}</p>{links()}</footer>",
                         f'<div class="footer">{say(dropped, 2, 20)}</div>'))
        blocks = leaf_blocks("".join(page))
        out.append(([(t.strip(kept + dropped) or "-", p, share) for t, p, share in blocks], [int(t[0] == kept) for t, _, _ in blocks]))
    return out


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html",
                      field: BlockField | None = None) -> DataFrame:
    """``key``, ``url``, text and n_chars of every row.

    ``text`` has the main blocks in page order, one a line, with character references decoded and
    white space inside a block turned into single spaces. It is empty for null, for empty pages
    and where no block is main text. Unclosed tags, comments and scripts are read as a browser
    reads them.
    """
    field = field or BlockField(labelled_pages())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for source in batch["page"]:
                blocks = leaf_blocks(source)
                texts.append("\n".join(b[0] for b, main in zip(blocks, field.decode(blocks), strict=True) if main))
            yield pd.DataFrame({"key": batch["key"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page")).mapInPandas(
        read, f"key {kind}, url string, text string, n_chars bigint").withColumnsRenamed({"key": key, "url": url})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
