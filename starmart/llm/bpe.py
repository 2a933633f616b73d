"""Encode whole texts with a trained byte-pair tokenizer, and decode them again, exactly.

Text splits at white space: no token crosses it, so a word's tokens are looked up once per distinct word.
A long stretch without white space (encoded data, some scripts) does not split.  It is halved until the
pieces are short, the pieces are encoded in parallel, and neighbours are joined pairwise up the tree: a
window around the join is encoded again, twice as wide each time, until it shares a token with the piece
on either side.  Byte-pair tokens depend only on their neighbours, so the spliced tokens are those of the
whole stretch, and no step takes time quadratic in its length.

Defined results: a NULL or empty text has no tokens, an empty id list and an empty decoded text; repeated
rows are encoded alike and all returned; an empty table gives an empty result.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Characters without white space from which a stretch is encoded in halves.
UNSPLIT_CHARS = 2048
#: Distinct words after which a worker forgets those it has not met lately.
REMEMBERED_WORDS = 400_000
#: Documents encoded and returned at a time.
ROWS_AT_ONCE = 128

_Tokens = list[tuple[int, int, int, int]]


def _splits_cleanly(text: str, at: int) -> bool:
    """Whether Unicode composition leaves the characters on both sides of ``at`` apart."""
    if at <= 0 or at >= len(text):
        return True
    before, after = text[at - 1], text[at]
    composed = unicodedata.normalize("NFC", before + after)
    apart = unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", after)
    return not unicodedata.combining(after) and composed == apart


class _Words:
    """Distinct words, by their UTF-8 bytes, with their token ids one after another."""

    def __init__(self):
        self.place: dict[bytes, int] = {}
        self._ids, self._ends = array("i"), array("q", [0])

    def add(self, word: bytes, ids: Sequence[int]) -> None:
        self.place[word] = len(self.place)
        self._ids.extend(ids)
        self._ends.append(len(self._ids))

    def ids_of(self, word: bytes) -> Sequence[int]:
        at = self.place[word]
        return self._ids[self._ends[at]: self._ends[at + 1]]

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places``, in order, and how many each word has."""
        ends = np.frombuffer(self._ends, dtype=np.int64)
        starts, counts = ends[places], ends[places + 1] - ends[places]
        before = np.cumsum(counts) - counts
        index = np.repeat(starts - before, counts) + np.arange(counts.sum())
        return (np.frombuffer(self._ids, dtype=np.int32)[index] if len(index) else np.zeros(0, np.int32)), counts


class TextCoder:
    """A tokenizer file with a memory of words already encoded."""

    def __init__(self, tokenizer_file: str, unsplit_chars: int = UNSPLIT_CHARS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplit_chars = unsplit_chars
        #: When the recent words are many they become the older ones, and only those that are met again
        #: are taken over.
        self._recent, self._older = _Words(), _Words()
        self._token_texts: pa.Array | None = None
        whole, *parts = (self._tokenizer.encode(text, add_special_tokens=False).ids for text in ("Ab.", "ab", "."))
        self._plain = whole == parts[0] + parts[1]

    def _encode(self, texts: list[str], starts: list[int]) -> list[_Tokens]:
        """Tokens of each text as (start, end, number among tokens of that span, id)."""
        result = []
        for encoding, shift in zip(self._tokenizer.encode_batch(texts, add_special_tokens=False), starts, strict=True):
            tokens: _Tokens = []
            for number, (start, end) in zip(encoding.ids, encoding.offsets, strict=True):
                place = (start + shift, end + shift)
                again = tokens[-1][2] + 1 if tokens and tokens[-1][:2] == place else 0
                tokens.append((*place, again, number))
            result.append(tokens)
        return result

    def _join(self, text: str, first: int, middle: int, last: int, left: _Tokens, right: _Tokens) -> _Tokens:
        """The tokens of ``text[first:last]`` from those of its parts before and after ``middle``."""
        width = 16
        while True:
            start, end = max(first, middle - width), min(last, middle + width)
            width *= 2
            while start > first and not _splits_cleanly(text, start):
                start -= 1
            while end < last and not _splits_cleanly(text, end):
                end += 1
            (window,) = self._encode([text[start:end]], [start])
            place = {token: i for i, token in enumerate(window)}
            kept_left, from_window = 0, 0
            if start > first:
                # A window's outermost tokens may come from its edge alone.
                kept_left = next((i for i in range(len(left), 0, -1) if left[i - 1][0] < start or place.get(left[i - 1], 0) > 0), 0)
                if not kept_left or left[kept_left - 1][0] < start:
                    continue
                from_window = place[left[kept_left - 1]] + 1
            kept_right, to_window = len(right), len(window)
            if end < last:
                edge = len(window) - 1
                kept_right = next((i for i, token in enumerate(right) if token[1] > end or place.get(token, edge) < edge), len(right))
                if kept_right == len(right) or right[kept_right][1] > end:
                    continue
                to_window = place[right[kept_right]]
            if from_window <= to_window:
                return left[:kept_left] + window[from_window:to_window] + right[kept_right:]

    def unsplit_ids(self, text: str) -> list[int]:
        """Ids of a long text, encoded in halves that are joined up a tree."""
        cuts = [0]
        while len(text) - cuts[-1] > self._unsplit_chars:
            cut = cuts[-1] + self._unsplit_chars // 2
            while not _splits_cleanly(text, cut):
                cut += 1
            cuts.append(cut)
        bounds = [*cuts, len(text)] if cuts[-1] < len(text) or len(cuts) == 1 else cuts
        parts = self._encode([text[a:b] for a, b in zip(bounds, bounds[1:])], bounds[:-1])
        while len(parts) > 1:
            joined = [
                self._join(text, bounds[i], bounds[i + 1], bounds[i + 2], parts[i], parts[i + 1])
                for i in range(0, len(parts) - 1, 2)
            ]
            if len(parts) % 2:
                joined.append(parts[-1])
            bounds = [*bounds[:-1:2], bounds[-1]]
            parts = joined
        return [token[3] for token in parts[0]]

    def _plain_parts(self, word: bytes) -> list[bytes]:
        """The known words that a word of ASCII letters, perhaps with a stop or comma after it, stands for."""
        letters, mark = (word[:-1], [word[-1:]]) if word[-1:] in (b".", b",") else (word, [])
        return [letters.lower(), *mark] if self._plain and letters.isalpha() else [word]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words; capitals and closing marks are taken from their plain parts where that is exact."""
        parts = {word: self._plain_parts(word) for word in words}
        self._encode_words(list({part for own in parts.values() for part in own}.difference(self._recent.place)))
        for word, own in parts.items():
            if word not in self._recent.place:
                self._recent.add(word, [i for part in own for i in self._recent.ids_of(part)])

    def _encode_words(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        short = [text for text in texts if len(text) <= self._unsplit_chars]
        encodings = iter(self._tokenizer.encode_batch_fast(short, add_special_tokens=False))
        for word, text in zip(words, texts, strict=True):
            self._recent.add(word, next(encodings).ids if len(text) <= self._unsplit_chars else self.unsplit_ids(text))

    def encode_texts(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 texts in one array, and where each text's begin and end in it."""
        split = [(text or b"").split() for text in texts]
        words = set().union(*split)
        if len(self._recent.place) + len(words) > REMEMBERED_WORDS:
            self._older, self._recent = self._recent, _Words()
        unseen = []
        for word in words.difference(self._recent.place):
            if word in self._older.place:
                self._recent.add(word, self._older.ids_of(word))
            else:
                unseen.append(word)
        self._learn(unseen)
        place = self._recent.place
        chosen = np.array([place[word] for text in split for word in text], dtype=np.int64)
        ids, counts = self._recent.gather(chosen)
        ends = np.cumsum([0, *map(len, split)])
        return ids, np.concatenate(([0], np.cumsum(counts)))[ends]

    def decoded(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The decoded text of each run of ids: their tokens' texts, joined by spaces."""
        if self._token_texts is None:
            size = self._tokenizer.get_vocab_size()
            self._token_texts = pa.array([self._tokenizer.decode([i], skip_special_tokens=False) for i in range(size)])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self._token_texts.take(pa.array(ids))), " ")


@lru_cache(maxsize=2)
def _coder(tokenizer_file: str) -> TextCoder:
    return TextCoder(tokenizer_file)


def encoded_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: ``doc_id``, its token ``ids`` and the text ``decoded`` from them.

    ``tokenizer_file`` must be readable on every executor.  It must be a tokenizer that drops white
    space and names no decoder, so that decoded tokens are joined by spaces.
    """
    slim = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                ids, offsets = coder.encode_texts(rows["text"].to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], lists, coder.decoded(ids, offsets)], ["doc_id", "ids", "decoded"]
                )

    schema = StructType([
        slim.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType()),
    ])
    return slim.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: ``n_tokens`` and SHA-256 digests of its ids (joined by spaces) and decoded text."""
    return encoded_documents(docs, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
