"""Document fingerprints by I-Match.

Of a document's terms, only those within a band of inverse document frequency are kept: words
in nearly every document say nothing about it, and words in hardly any other are often typing
errors. The distinct kept terms are hashed once for each of several random lexicons, of which
some hold half of all terms and some only a few. Two documents with the same terms agree in
all hashes; after an edit the hashes of those lexicons survive that hold no changed term.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import free_shuffles, stored
from tessera.llm.words import blocks, mix
from tessera.sources.tables import read_table

# Terms are kept whose ln(documents / frequency) / ln(documents) lies in this band.
BAND = (0.2, 0.8)
# Every task holds so many of the kept terms at most, 8 bytes each. Of the rarer ones it gets those in its texts.
MOST_TERMS = 1 << 23
# Terms that a task counts at a time.
COUNTED_TERMS = 1 << 22
# Share of all terms in each lexicon.
LEXICONS = (1 / 2,) * 2 + (1 / 8,) * 2 + (1 / 32,) * 6 + (1 / 128,) * 10 + (1 / 512,) * 12
DIGITS = 4
NO_TERM = "0" * DIGITS
_FACTORS = mix(np.arange(1, len(LEXICONS) + 1, dtype=np.uint64)) | np.uint64(1)


def _distinct(block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text: their texts' numbers and their hashes."""
    owner = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    order = np.lexsort((block.hashes, owner))
    owner, terms = owner[order], block.hashes[order]
    fresh = np.ones(len(terms), bool)
    fresh[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    return owner[fresh], terms[fresh]


def term_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The hash of every term (``term``) and the number of documents that hold it (``n``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def counted() -> pd.DataFrame:
            terms, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"term": terms.view(np.int64), "n": n})

        for batch in batches:
            for _, block in blocks(batch["text"].tolist()):
                held.append(_distinct(block)[1])
                size += len(held[-1])
                if size >= COUNTED_TERMS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def split_terms(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND,
                most: int = MOST_TERMS) -> tuple[np.ndarray, DataFrame | None]:
    """The terms in the band, counted over all documents: the sorted hashes of the most frequent
    ones, ``most`` at most, and a table of the others (``term``) if there are any."""
    total = max(docs.count(), 2)
    high, low = (total ** (1 - x) for x in band)
    kept = stored(term_counts(docs, text).where(F.col("n").between(int(low), int(high) + 1)), "terms")
    free_shuffles(docs.sparkSession)
    doublings = F.floor(F.log2(F.col("n") / int(low)))
    sizes = dict(kept.groupBy(doublings.alias("doublings")).count().collect())  # at most 64 rows
    least = 0
    while sum(n for step, n in sizes.items() if step >= least) > most:
        least += 1
    terms = kept.where(doublings >= least).select("term").toArrow()["term"].to_numpy()
    return np.sort(terms.astype(np.int64).view(np.uint64)), kept.where(doublings < least).select("term") if least else None


def banded_terms(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND, most: int = MOST_TERMS) -> np.ndarray:
    """The first part of :func:`split_terms`: all terms in the band, unless there are more than ``most``."""
    return split_terms(docs, text, band, most)[0]


def rarer_terms(texts: DataFrame, banded: np.ndarray, rest: DataFrame) -> DataFrame:
    """For each ``range`` of the texts, those of their terms that are in the table ``rest`` (``terms``)."""
    def unknown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = batch["range"].to_numpy()
            for first, block in blocks(batch["text"].tolist()):
                owner, terms = _distinct(block)
                new = ~_among(terms, banded)
                yield pd.DataFrame({"range": ranges[first + owner[new]], "term": terms[new].view(np.int64)}).drop_duplicates()

    found = texts.select("range", "text").mapInPandas(unknown, "range int, term bigint").distinct().join(rest, "term")
    return found.groupBy("range").agg(F.collect_list("term").alias("terms"))


def _by_range(rows: DataFrame, terms: DataFrame | None, *order: Column | str) -> DataFrame:
    """The rows of each ``range`` together and in order, after a row with the range's ``terms``, if it has any."""
    rows = rows.withColumn("terms", F.lit(None).cast("array<bigint>"))
    if terms is not None:
        # a key that isn't null, so that whole numbers stay whole in pandas
        rows = rows.unionByName(terms.withColumn("key", F.lit(0).cast(rows.schema["key"].dataType)), allowMissingColumns=True)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "range").sortWithinPartitions("range", F.col("terms").isNull(), *order)


def _with_terms(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of each batch without those that hold terms, and the sorted terms of all its ranges."""
    last: list[np.ndarray] = []
    for batch in batches:
        given = batch["terms"].notna()
        held = last + [np.asarray(t, np.int64).view(np.uint64) for t in batch["terms"][given]]
        last = held[-1:]  # its range may go on in the next batch
        yield batch[~given], np.unique(np.concatenate(held)) if held else np.zeros(0, np.uint64)


def _among(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the terms are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(terms), bool)
    return known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms


def fingerprints(texts: Sequence[str | None], *banded: np.ndarray) -> list[str]:
    """A fingerprint for each text: for every lexicon, four digits that depend on the text's kept
    terms in it, or zeros without any. Kept are the terms in any of the sorted arrays ``banded``; a
    text with none of them keeps all its terms."""
    out: list[str] = []
    for _, block in blocks(texts):
        owner, terms = _distinct(block)
        n = len(block.offsets) - 1
        kept = np.logical_or.reduce([_among(terms, known) for known in banded])
        kept |= ~np.isin(owner, np.unique(owner[kept]))
        owner, terms = owner[kept], terms[kept]
        bounds = np.searchsorted(owner, np.arange(n + 1))
        spread, columns = mix(terms ^ np.uint64(0xA5A5A5A5)), []
        for factor, share in zip(_FACTORS, LEXICONS, strict=True):
            inside = np.flatnonzero(spread * factor < np.uint64(int(share * 2 ** 64)))
            sums = np.zeros(len(inside) + 1, np.uint64)
            np.cumsum(spread[inside], dtype=np.uint64, out=sums[1:])
            ends = np.searchsorted(inside, bounds)
            columns.append((mix(sums[ends[1:]] - sums[ends[:-1]]) >> np.uint64(48)).astype(">u2"))
        out += [row.tobytes().hex() for row in np.stack(columns, 1)] if n else []
    return out


def likeness(a: str, b: str) -> float:
    """Share of the lexicons that agree, of those that hold a term of either document."""
    if a == b:
        return 1.0
    pairs = [(a[i:i + DIGITS], b[i:i + DIGITS]) for i in range(0, len(a), DIGITS)]
    told = [x == y for x, y in pairs if x != NO_TERM or y != NO_TERM]
    return sum(told) / len(told) if told else 0.0


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = MOST_TERMS) -> DataFrame:
    """``key`` and fingerprint of every row. Null is an empty text; equal texts have equal
    fingerprints, and so have all texts without a word. A task holds ``most`` terms and the rarer ones of its texts."""
    banded, rest = split_terms(docs, text, most=most)
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if rest is None:
        own = own.withColumn("terms", F.lit(None).cast("array<bigint>"))
    else:
        ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        own = own.withColumn("range", F.pmod(F.xxhash64("text"), F.lit(ranges)).cast("int"))
        own = _by_range(own, rarer_terms(own, banded, rest))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, rarer in _with_terms(batches):
            yield pd.DataFrame({"key": batch["key"], "fingerprint": fingerprints(batch["text"].tolist(), banded, rarer)})

    kind = docs.schema[key].dataType.simpleString()
    return own.mapInPandas(judge, f"key {kind}, fingerprint string").withColumnRenamed("key", key)


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents in ranges of descending ``key``, each range followed by the document that
    comes after it (``extra`` is then true); the first document follows the last one.

    ``key`` is a number. :func:`_in_turn` puts the rows in order.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * parts
    cuts = sorted(set(docs.select(F.col(key).cast("double").alias("k")).approxQuantile(
        "k", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))))
    cut = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>")
    own = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.withColumn("range", F.size(F.filter(cut, lambda c: F.coalesce(c <= F.col("key"), F.lit(False)))))
    heads = own.groupBy("range").agg(F.max("key").alias("head")).orderBy("range").collect()  # a row for each range
    after = [(r["range"], r["head"], heads[(i + 1) % len(heads)]["range"]) for i, r in enumerate(heads)]
    kind = docs.schema[key].dataType.simpleString()
    after = F.broadcast(spark.createDataFrame(after, f"range int, head {kind}, before int"))
    places = F.when(F.col("key").eqNullSafe(F.col("head")), F.array(
        F.struct(F.col("range"), F.lit(False).alias("extra")), F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))
    )).otherwise(F.array(F.struct(F.col("range"), F.lit(False).alias("extra"))))
    return own.join(after, "range").select("key", "text", F.explode(places).alias("at")).select(
        "key", "text", "at.range", "at.extra")


def _in_turn(placed: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """The ranges of :func:`with_next`, each in descending order of the keys, null keys last."""
    return _by_range(placed, terms, "extra", F.col("key").desc_nulls_last(), F.xxhash64("text"))


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[tuple], list[str], list[int], np.ndarray]]:
    """Rows in turn (key, text, range, extra), the edited texts, the places of their rows, and the ranges' terms."""
    held: list[tuple] = []
    for batch, terms in _with_terms(batches):
        rows = held + list(zip(batch["key"], batch["text"], batch["range"], batch["extra"], strict=True))
        edited, at = [], []
        for i, (row, following) in enumerate(zip(rows, rows[1:], strict=False)):
            if not row[3]:
                half = len(row[1]) // 2
                edited.append(row[1][:len(row[1]) - half] + following[1][:half])
                at.append(i)
        yield rows, edited, at, terms
        held = rows[-1:]


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = MOST_TERMS) -> DataFrame:
    """How fingerprints stand an edit: for every row ``key``, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.

    The edit replaces the last half of a text by the first characters of the next document in
    descending order of ``key``. ``near_edited`` and ``near_next`` are the likeness of the
    fingerprint to those of the edited text and of the next document. A task holds ``most`` terms
    and the rarer ones of its texts.
    """
    banded, rest = split_terms(docs, text, most=most)
    placed, terms = with_next(docs, key, text), None
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def all_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, edited, at, _ in _edits(batches):
            yield pd.DataFrame({"range": [r[2] for r in rows] + [rows[i][2] for i in at], "text": [r[1] for r in rows] + edited})

    if rest is not None:
        terms = stored(rarer_terms(_in_turn(placed).mapInPandas(all_texts, "range int, text string"), banded, rest), "rarer-terms")
        free_shuffles(docs.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, edited, at, rarer in _edits(batches):
            texts = [r[1] for r in rows]
            prints, changed = fingerprints(texts, banded, rarer), fingerprints(edited, banded, rarer)
            yield pd.DataFrame([(rows[i][0], len(texts[i]), hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest(),
                                 prints[i], c, likeness(prints[i], c), likeness(prints[i], prints[i + 1]))
                                for i, e, c in zip(at, edited, changed, strict=True)], columns=names)

    kind = docs.schema[key].dataType.simpleString()
    return _in_turn(placed, terms).mapInPandas(
        compare, f"key {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double").withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edited(read_table(spark, root, "documents"))
