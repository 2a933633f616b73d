"""Find licence texts and notices by templates whose mandatory wording must match exactly.

A template is compiled into an automaton over words: a mandatory word is one step, an optional region can
be jumped over, a replaceable one takes any of a bounded number of words.  A text matches from a word on if
the automaton accepts a run of words that starts there; the longest run counts.  Automata only run where a
template's first two words stand, which one regular expression finds for all templates.

Defined results: a NULL or empty text has no words and no places; repeated rows are all returned; an empty
table gives an empty result; a text of any length is read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starmart.llm.license_templates import Template
from starmart.llm.terms import TERMS_ONLY

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;[^>]*)>>")


class Automaton:
    """The words that a template accepts, one step a word."""

    def __init__(self, text: str):
        #: What each step takes: a word, or a pattern that the word must match.
        self.steps: list[bytes | re.Pattern[bytes]] = []
        jumps: dict[int, set[int]] = {}
        opened: list[int] = []
        for i, part in enumerate(_MARKUP.split(text)):
            if i % 2 == 0:
                self.steps += part.encode().translate(TERMS_ONLY).split()
            elif part == "beginOptional":
                opened.append(len(self.steps))
            elif part == "endOptional":
                jumps.setdefault(opened.pop(), set()).add(len(self.steps))
            else:
                settings = dict(setting.split("=", 1) for setting in part.split(";")[1:])
                first, count = len(self.steps), int(settings["words"])
                self.steps += [re.compile(settings.get("match", ".+").encode(), re.DOTALL)] * count
                for step in range(first, first + count):
                    jumps.setdefault(step, set()).add(first + count)
        self._reach = [frozenset([len(self.steps)])]
        for step in reversed(range(len(self.steps))):
            onward = (self._reach[len(self.steps) - target] for target in jumps.get(step, ()) if target > step)
            self._reach.append(frozenset([step]).union(*onward))
        self._reach.reverse()
        self.start = tuple(self.steps[:2])
        if len(self.start) < 2 or not all(isinstance(word, bytes) for word in self.start) or {0, 1} & jumps.keys():
            raise ValueError("a template must start with two mandatory words")

    def accepted(self, words: Iterable[bytes]) -> int:
        """How many of ``words``, from the first, make the longest run that the template accepts; 0 for none."""
        states, longest = self._reach[0], 0
        for count, word in enumerate(words, 1):
            taken = (s + 1 for s in states if s < len(self.steps) and self._takes(self.steps[s], word))
            states = frozenset().union(*(self._reach[s] for s in taken))
            if not states:
                break
            if len(self.steps) in states:
                longest = count
        return longest

    @staticmethod
    def _takes(step: bytes | re.Pattern[bytes], word: bytes) -> bool:
        return step == word if isinstance(step, bytes) else step.fullmatch(word) is not None


class Scanner:
    """All templates together: finds every place in a text where one is accepted."""

    def __init__(self, templates: Sequence[Template]):
        self._by_start: dict[tuple[bytes, ...], list[tuple[Template, Automaton]]] = {}
        for template in templates:
            automaton = Automaton(template.text)
            self._by_start.setdefault(automaton.start, []).append((template, automaton))
        starts = b"|".join(b" +".join(map(re.escape, start)) for start in self._by_start)
        self._starts = re.compile(rb"(?<![^ ])(?=(?:" + starts + rb")(?![^ ]))")

    def places(self, text: bytes) -> tuple[int, list[tuple[Template, int, int]]]:
        """The number of words, and (template, first word, number of words) of every place in order."""
        text = text.translate(TERMS_ONLY)
        inside = np.frombuffer(text, dtype=np.uint8) != 0x20
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        found, counted, before = [], 0, 0
        for match in self._starts.finditer(text) if self._by_start else ():
            at = match.start()
            before += int(np.count_nonzero(begins[counted:at]))
            counted = at
            first_two = tuple(word.group() for word, _ in zip(_words(text, at), range(2)))
            for template, automaton in self._by_start[first_two]:
                length = automaton.accepted(word.group() for word in _words(text, at))
                if length:
                    found.append((template, before, length))
        return int(np.count_nonzero(begins)), found


def _words(text: bytes, start: int) -> Iterator[re.Match[bytes]]:
    return re.compile(rb"[^ ]+").finditer(text, start)


def _covered(places: list[tuple[Template, int, int]]) -> int:
    """How many words lie in at least one place."""
    total = end = 0
    for _, first, length in places:
        total += max(0, first + length - max(first, end))
        end = max(end, first + length)
    return total


@lru_cache(maxsize=4)
def _scanner(templates: tuple[Template, ...]) -> Scanner:
    return Scanner(templates)


_PLACE = StructType([
    StructField("template", StringType()), StructField("label", StringType()),
    StructField("first_word", LongType()), StructField("n_words", LongType()),
])


def license_places(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_covered`` (words in a place) and ``places``.

    A place names the ``template`` and its ``label``, its ``first_word`` (from 0) and its ``n_words``.
    """
    slim = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    templates = tuple(templates)
    schema = StructType([
        slim.schema["doc_id"], StructField("n_words", LongType()), StructField("n_covered", LongType()),
        StructField("places", ArrayType(_PLACE)),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(templates)
        names = [field.name for field in _PLACE]
        for batch in batches:
            counts, covered, places = [], [], []
            for text in batch["text"]:
                count, found = scanner.places(text.as_py() or b"")
                counts.append(count)
                covered.append(_covered(found))
                places.append([dict(zip(names, (t.name, t.label, first, n), strict=True)) for t, first, n in found])
            kind = pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(covered, pa.int64()), pa.array(places, kind)],
                [field.name for field in schema],
            )

    return slim.mapInArrow(scan, schema)
