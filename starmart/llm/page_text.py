"""Extract the main text of web pages with a conditional random field over their text blocks.

A page is read into leaf blocks: text between block-level tags, each with the tags, classes and ids around
it.  A linear-chain model scores every block as main text or not from those surroundings and from the
text itself (length, share of links, how it ends), and neighbouring blocks through the labels they take;
the best labelling of the whole page is found by the Viterbi algorithm.  The model is trained on the
labelled pages of ``labelled_pages`` when first used, in a few seconds, and is a few hundred numbers.

Defined results: a NULL or empty page, or one without main text, gives empty text; scripts, styles,
comments and the elements of a page's head are never text; unclosed and stray tags are tolerated, but an
unclosed script, style, title, text area or frame runs to the end of the page, as it does in browsers;
repeated rows are all returned; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from starmart.llm.labelled_pages import labelled_pages

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_LINK_TAG = re.compile(r"<(/?)a(?![^\s/>])", re.IGNORECASE)
_MARKS = re.compile(r"[\W_]+")
_NAME_WORD = re.compile("[a-z]+")

#: Elements whose content is never text of the page: those that hold characters up to their closing tag, and those
#: that hold elements.
RAW = frozenset("iframe script style textarea title".split())
UNREAD = frozenset("noscript object select svg template".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub "
    "sup time tt u var wbr".split()
)


class Block(NamedTuple):
    text: str
    surroundings: frozenset[str]
    link_chars: int


def _surroundings(tag: str, attributes: str) -> frozenset[str]:
    """What an element says of the blocks in it.  Classes of the whole page say nothing of its parts."""
    names = {f"tag {tag}"}
    if attributes and tag not in ("html", "body"):
        for found in _NAMES.finditer(attributes):
            names.update(f"name {word}" for word in _NAME_WORD.findall("".join(filter(None, found.groups())).lower()))
    return frozenset(names)


def _letters(text: str) -> int:
    """How many letters and digits a text has."""
    return len(_MARKS.sub("", text))


def _inside(around: frozenset[str], tag: str, attributes: str) -> frozenset[str]:
    """The surroundings of blocks in an element.  What lies around an article or the main part counts as far away."""
    if tag in ("article", "main"):
        around = frozenset(name if name.startswith("far ") else f"far {name}" for name in around)
    return around | _surroundings(tag, attributes)


def _element_ends(page: str, tag: str) -> dict[int, int]:
    """Where each closed element of a kind ends, by the end of its opening tag."""
    ends: dict[int, int] = {}
    opened: list[int] = []
    for found in re.finditer(rf"<(/?){tag}(?![^\s/>])", page, re.IGNORECASE):
        whole = _PIECE.match(page, found.start())
        if not found[1]:
            if not _closes_itself(tag, whole["attributes"]):
                opened.append(whole.end())
        elif opened:
            ends[opened.pop()] = whole.end()
    return ends


def _closes_itself(tag: str, attributes: str) -> bool:
    return tag == "svg" and attributes.endswith("/")


def leaf_blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    open_counts: Counter[str] = Counter()
    text: list[str] = []
    link_chars = 0
    link_end = 0
    unread_ends: dict[str, dict[int, int]] = {}

    def end_block() -> None:
        nonlocal link_chars
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            blocks.append(Block(whole, open_tags[-1][1], link_chars))
        text.clear()
        link_chars = 0

    place = 0
    while found := _PIECE.match(page, place):
        place = found.end()
        if (plain := found["text"]) is not None:
            text.append(plain)
            if place <= link_end:
                link_chars += _letters(plain)
            continue
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if tag == "a" and not found["close"]:
            following = _LINK_TAG.search(page, place)  # A link that nobody closes is none.
            link_end = following.start() if following and following[1] else 0
        if tag == "br":
            text.append(" ")
        if tag in INLINE or tag == "br":
            continue
        end_block()
        if found["close"]:
            closed = open_counts[tag] == 0
            while not closed:
                inner = open_tags.pop()[0]
                open_counts[inner] -= 1
                closed = inner == tag
        elif tag in UNREAD:
            if tag not in unread_ends:
                unread_ends[tag] = _element_ends(page, tag)
            place = unread_ends[tag].get(place, place)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.IGNORECASE).search(page, place)
            place = end.end()
        elif tag not in VOID and tag != "head":  # A head may end without a tag, so nothing counts as inside it.
            if open_tags[-1][0] in ("p", "li", "dt", "dd", "td", "th", "tr", "option") and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag):
                open_counts[open_tags.pop()[0]] -= 1
            open_tags.append((tag, _inside(open_tags[-1][1], tag, found["attributes"])))
            open_counts[tag] += 1
    end_block()
    return blocks


def block_features(block: Block) -> set[str]:
    """What the model knows of a block."""
    size = len(block.text)
    features = {"any", f"length {min(size, 2000).bit_length() // 2}", *block.surroundings}
    features.add(f"links {4 * block.link_chars // max(_letters(block.text), block.link_chars) if block.link_chars else 0}")
    if block.text[-1] in ".!?\"'":
        features.add("ends like a sentence")
    if "©" in block.text:
        features.add("copyright")
    return features


class ChainModel:
    """A linear-chain conditional random field with two labels: 1 for main text, 0 for the rest."""

    def __init__(self, pages: list[list[tuple[set[str], int]]], rounds: int = 300, rate: float = 0.1, decay: float = 0.002):
        """Fit to pages of (features, label) blocks by gradient ascent on the labels' likelihood."""
        names = sorted({name for page in pages for features, _ in page for name in features})
        number = {name: i for i, name in enumerate(names)}
        longest = max(map(len, pages))
        there = np.zeros((len(pages), longest), dtype=bool)
        label = np.zeros((len(pages), longest), dtype=int)
        given = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
        for i, page in enumerate(pages):
            for j, (features, truth) in enumerate(page):
                there[i, j], label[i, j] = True, truth
                given[i, j, [number[name] for name in features]] = 1
        truth = np.eye(2)[label] * there[..., None]
        pairs = np.einsum("pia,pib->ab", truth[:, :-1], truth[:, 1:])
        weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
        momentum = [np.zeros_like(weights), np.zeros_like(steps)]
        for _ in range(rounds):
            single, double = self._marginals(given @ weights, steps, there)
            slopes = [
                np.einsum("pif,pia->fa", given, truth - single) / len(pages) - decay * weights,
                (pairs - double) / len(pages) - decay * steps,
            ]
            for i, (values, slope) in enumerate(zip((weights, steps), slopes, strict=True)):
                momentum[i] = 0.9 * momentum[i] + rate * slope
                values += momentum[i]
        self.weights = dict(zip(names, (weights[:, 1] - weights[:, 0]).tolist(), strict=True))
        self.steps = steps.tolist()

    @staticmethod
    def _marginals(scores: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each label at each place, and expected counts of neighbouring labels."""
        count, longest, _ = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for j in range(1, longest):
            moved = np.logaddexp.reduce(ahead[:, j - 1, :, None] + steps, axis=1) + scores[:, j]
            ahead[:, j] = np.where(there[:, j, None], moved, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (scores[:, j + 1] + back[:, j + 1])[:, None, :], axis=2)
            back[:, j] = np.where(there[:, j + 1, None], moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead + back - total[:, None, None]) * there[..., None]
        joint = ahead[:, :-1, :, None] + steps + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
        return single, (np.exp(np.where(there[:, 1:, None, None], joint, -np.inf))).sum(axis=(0, 1))

    def labels(self, blocks: list[set[str]]) -> list[int]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.steps
        best0 = best1 = 0.0
        came: list[tuple[int, int]] = []
        for i, features in enumerate(blocks):
            score = sum(self.weights.get(name, 0.0) for name in features)
            if i:
                from0, from1 = (best0 + stay0, best1 + to0), (best0 + to1, best1 + stay1)
                came.append((int(from0[1] > from0[0]), int(from1[1] > from1[0])))
                best0, best1 = max(from0), max(from1)
            best1 += score
        label = int(best1 > best0)
        result = [label]
        for before in reversed(came):
            label = before[label]
            result.append(label)
        return result[::-1] if blocks else []


@lru_cache(maxsize=1)
def trained_model() -> ChainModel:
    """The model fitted to the labelled pages; a block is main text if its element or one around it says so."""
    pages = []
    for page in labelled_pages():
        blocks = leaf_blocks(page)
        pages.append([
            (block_features(block._replace(surroundings=block.surroundings - {"name maintext"})), int("name maintext" in block.surroundings))
            for block in blocks
        ])
    return ChainModel(pages)


def main_text(page: str | None, model: ChainModel) -> str:
    blocks = leaf_blocks(page or "")
    labels = model.labels([block_features(block) for block in blocks])
    return " ".join(block.text for block, label in zip(blocks, labels, strict=True) if label)


def extracted(html: Column) -> Column:
    """The main text of a column of pages."""
    model = trained_model()

    @arrow_udf(StringType())
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), model) for page in pages], pa.string())

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page."""
    texts = pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
