"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, text_slices
from panelcast.llm.ngrams import BINS, counted, grams, row_sums

SIZES = (2, 3)
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def _bins(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [grams(data, offsets, n, lower=True) + i * BINS for i, n in enumerate(SIZES)]


def _per_row(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    both = _bins(data, offsets)
    return [np.concatenate([b[a:z] for b in both]) for a, z in zip(offsets, offsets[1:])]


def _features(batches):
    """Each text's n-grams with their counts, and its length in bytes."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            found = [np.unique(row, return_counts=True) for row in _per_row(data, offsets)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("at"), rows.column("lang"), pa.array(np.diff(offsets)), *(pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (0, 1))],
                ["at", "lang", "size", "bins", "counts"])


class LanguageModel:
    """Weights per n-gram and language, learned by follow-the-regularised-leader with L1 and L2 penalties.

    ``examples`` are (language, bytes, n-grams, counts) of texts. A text's features are its n-gram frequencies times their inverse document
    frequencies. One text in five sets the temperature that calibrates the
    probabilities and teaches nothing else.
    """

    def __init__(self, examples: list[tuple[str, int, list[int], list[int]]], rarity: np.ndarray, passes: int = 3,
                 alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.langs = sorted({lang for lang, *_ in examples})
        rows = [(np.array(own), 50 * rarity[own] * np.array(n) / size, self.langs.index(lang)) for lang, size, own, n in examples if size]
        z, squares = np.zeros((2, len(rarity), len(self.langs)))

        def weights(own):
            big = np.abs(z[own]) > l1
            return np.where(big, (np.sign(z[own]) * l1 - z[own]) / ((beta + np.sqrt(squares[own])) / alpha + l2), 0)

        def chances(score):
            e = np.exp(score - score.max())
            return e / e.sum()

        held = rows[::5] if len(rows) >= 50 else []
        for _ in range(passes):
            for i, (own, x, y) in enumerate(rows):
                if held and i % 5 == 0:
                    continue
                w = weights(own)
                p = chances(x @ w)
                p[y] -= 1
                slope = x[:, None] * p
                more = squares[own] + slope**2
                z[own] += slope - (np.sqrt(more) - np.sqrt(squares[own])) / alpha * w
                squares[own] = more
        scores = [(x @ weights(own), y) for own, x, y in held]
        loss = lambda t: -sum(np.log(chances(s / t)[y] + 1e-12) for s, y in scores)
        temperature = min(np.geomspace(0.2, 5, 33), key=loss) if scores else 1.0
        self.table = (weights(slice(None)) * (50 * rarity / temperature)[:, None]).T.astype(np.float32).copy()

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and probability of the likeliest language of each row."""
        own = _bins(data, offsets)
        size = np.maximum(np.diff(offsets), 1)
        score = np.stack([sum(row_sums(w[b], offsets) for b in own) / size for w in self.table], 1)
        e = np.exp(score - score.max(1, keepdims=True))
        best = score.argmax(1)
        return best, e[np.arange(len(best)), best] / e.sum(1)


def _predicted(model: LanguageModel | None):
    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                letters = row_sums(_LETTER[data], offsets) > 0
                for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
                    letters[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode())
                if model:
                    best, chance = model.predict(data, offsets)
                    langs = [model.langs[b] if ok else "und" for b, ok in zip(best, letters)]
                else:
                    langs, chance = ["und"] * len(rows), np.zeros(len(rows))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("held_out"), pa.array(langs, pa.string()),
                     pa.array(np.where(letters, np.clip(chance, 0, 1), 0.0))], ["doc_id", "held_out", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    Rows whose id's CRC-32 leaves 1 when divided by 3 are held out: nothing is
    learned from them. Document frequencies come from all other labelled rows;
    the weights from about ``per_language`` of them per language, picked by
    hash. Texts without a letter (and null ones) are ``und`` with score 0, as
    are all texts if no row is labelled.
    """
    held = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), held.alias("held_out"))
    known = source.where("not held_out and lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    model = None
    if sizes:
        frequency = counted(known, _per_row, len(SIZES) * BINS, once=True)
        rarity = np.log((1 + sum(sizes.values())) / (1 + frequency))
        share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)]), F.col("lang"))
        place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
        sample = known.where(place < share).select(F.xxhash64("doc_id", "text").alias("at"), "lang", "text").mapInArrow(
            _features, "at long, lang string, size long, bins array<long>, counts array<long>").collect()
        sample.sort(key=lambda r: (r.at, r.lang))
        if sample:
            model = LanguageModel([(r.lang, r["size"], r.bins, r.counts) for r in sample], rarity)
    return source.select("doc_id", "held_out", "text").mapInArrow(
        _predicted(model), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
