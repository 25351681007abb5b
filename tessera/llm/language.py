"""Language identification by cross-parsing.

For every language, a suffix automaton holds all substrings of a reference text. A document
is parsed against it into phrases, each the longest match from where the last one ended. Text
in the reference's language falls into few long phrases. Their number, normalised to bits per
character by the reference's length, estimates how badly the reference describes the text;
the language with the lowest figure wins.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Bounds of what is learned for each language: documents, and characters in all of them. Longer
# documents are not learned from.
REFERENCE_DOCS = 64
REFERENCE_CHARS = 16_000
UNDETERMINED = "und"
# Texts are parsed side by side in lanes of this many characters.
LANE = 256
BLOCK_CHARS = 1 << 20
_CODES = 0x3000  # characters from here on share one code for each 256 of them


def _codes(text: str) -> np.ndarray:
    """Characters as small numbers, without regard to case; anything but letters is a break."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < _CODES, points, _CODES + (points >> 8)).astype(np.int64)


class Reference:
    """Suffix automaton of a text over the alphabet of all references."""

    def __init__(self, codes: list[int], letters: int):
        links, sizes, moves, last = [-1], [0], [{}], 0
        self.start = np.zeros(letters, np.int32)  # the state after each character alone
        for c in codes:
            new = len(sizes)
            links.append(0)
            sizes.append(sizes[last] + 1)
            moves.append({})
            p = last
            while p >= 0 and c not in moves[p]:
                moves[p][c] = new
                p = links[p]
            if p >= 0:
                q = moves[p][c]
                if sizes[q] == sizes[p] + 1:
                    links[new] = q
                else:
                    twin = len(sizes)
                    links.append(links[q])
                    sizes.append(sizes[p] + 1)
                    moves.append(dict(moves[q]))
                    links[q] = links[new] = twin
                    while p >= 0 and moves[p].get(c) == q:
                        moves[p][c] = twin
                        p = links[p]
            last = new
        self._store(moves)
        self.bits = np.log2(max(len(codes), 2))

    def _store(self, moves: list[dict[int, int]]) -> None:
        """Puts all moves into one array: those of a state lie at its base plus their characters, and
        each names its state. States with many moves are placed first, the others fill the gaps."""
        size = sum(map(len, moves))
        taken, base, last, free = bytearray(2 * size + 2 * len(self.start)), np.zeros(len(moves), np.int64), 0, 0
        for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
            out = sorted(moves[state])
            if len(out) == 1:
                free = place = taken.index(0, free)
            elif out:
                place = last
                while any(taken[place + c - out[0]] for c in out):
                    place += 1
                last = place
            else:
                continue
            base[state] = place - out[0]
            for c in out:
                taken[place + c - out[0]] = 1
            if len(taken) < place + 2 * len(self.start):
                taken += bytes(len(taken) + 2 * len(self.start))
        owner = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        at = base[owner] + np.fromiter((c for m in moves for c in m), np.int64, size)
        shift = max(0, -int(base.min()))
        self.base = (base + shift).astype(np.int32)
        length = int(self.base.max()) + len(self.start)
        self.owner, self.target = np.full(length, -1, np.int32), np.zeros(length, np.int32)
        self.owner[at + shift] = owner
        self.target[at + shift] = np.fromiter((t for m in moves for t in m.values()), np.int64, size)
        self.start[list(moves[0])] = list(moves[0].values())

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``lanes``. Where a match ends, the next phrase begins with the
        same character. Code 0 fills lanes up and matches everywhere."""
        state, count = np.zeros(lanes.shape[1], np.int32), np.ones(lanes.shape[1], np.int32)
        for row in lanes:
            at = self.base[state] + row
            filled = row == 0
            ended = (self.owner[at] != state) & ~filled
            count += ended
            state = np.where(ended, self.start[row], np.where(filled, state, self.target[at]))
        return count


class LanguageModel:
    """References of several languages. Equal texts get equal results."""

    def __init__(self, texts: Mapping[str, str]):
        coded = {lang: _codes(text) for lang, text in sorted(texts.items())}
        seen = np.unique(np.concatenate([*coded.values(), [32]]))
        self.alphabet = np.ones(_CODES + (0x110000 >> 8) + 1, np.int32)  # 1: in no reference
        self.alphabet[seen] = np.arange(2, len(seen) + 2)
        self.languages = list(coded)
        self.references = [Reference(self.alphabet[c].tolist(), len(seen) + 2) for c in coded.values()]

    def rates(self, texts: list[str]) -> np.ndarray:
        """Bits a character of each text by each reference."""
        coded = [self.alphabet[_codes(t)] for t in texts]  # some characters become two in lower case
        width = [max(1, -(-len(c) // LANE)) for c in coded]
        lanes = np.zeros((sum(width), LANE), np.int32)
        at = np.cumsum([0, *width])
        flat = lanes.ravel()
        for codes, first in zip(coded, at, strict=False):
            flat[first * LANE:first * LANE + len(codes)] = codes
        lanes = np.ascontiguousarray(lanes.T)
        sizes = np.array([max(len(c), 1) for c in coded])
        return np.stack([np.add.reduceat(r.phrases(lanes), at[:-1]) * r.bits / sizes for r in self.references], 1)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Languages and scores: how much lower the winner's rate is than the next one's, as a share."""
        rates = self.rates(texts)
        order = np.sort(rates, 1)
        score = 1 - order[:, 0] / order[:, 1] if len(self.languages) > 1 else np.ones(len(texts))
        return np.array(self.languages, object)[rates.argmin(1)], np.clip(score, 0, 1)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """A model from labelled documents, or None if none has text and language.

    Of every language, up to ``REFERENCE_DOCS`` documents drawn by their keys are learned from, whole,
    as long as they have no more than ``REFERENCE_CHARS`` characters together.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}") & (F.length(text) <= REFERENCE_CHARS)).select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.length(text).alias("size"))
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key", "size")
    chosen = usable.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= REFERENCE_DOCS).orderBy("lang", "n").collect()
    left, keys = {row.lang: REFERENCE_CHARS for row in chosen}, []
    for row in chosen:
        if row["size"] <= left[row.lang]:
            left[row.lang] -= row["size"]
            keys.append(row.key)
    texts: dict[str, list[str]] = {}
    drawn_docs = docs.where(F.col(key).isin(keys) & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}") & (F.length(text) <= REFERENCE_CHARS))
    drawn_docs = drawn_docs.groupBy(F.col(key).alias("key")).agg(F.min(F.struct(F.col(lang).alias("lang"), F.col(text).alias("text")))
                                                                 .alias("doc"))
    for row in drawn_docs.orderBy(F.xxhash64("key"), "key").select("doc.lang", "doc.text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel({name: "\n".join(own) for name, own in texts.items()}) if texts else None


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Language (``lang``) and score (0 to 1) of each whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is everything without a
    model. On equal rates the language first in code-point order wins.
    """
    @F.pandas_udf("lang string, score double")
    def judge(series: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in series]
        langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        rows, size = [], 0
        for i, t in enumerate(texts):
            if model and any(map(str.isalpha, t)):
                rows.append(i)
                size += len(t)
            if rows and (size >= BLOCK_CHARS or i + 1 == len(texts)):
                langs[rows], scores[rows] = model.predict([texts[j] for j in rows])
                rows, size = [], 0
        return pd.DataFrame({"lang": langs, "score": scores})

    return judge(text)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row is in a fold, by the checksum of its key as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(~in_fold("doc_id", 3, 1)))
    found = docs.select("doc_id", language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score")
