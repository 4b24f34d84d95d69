"""Text quality by importance resampling between two hashed n-gram models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged, text_slices, word_hashes
from panelcast.llm.ngrams import BINS, counted, grams, row_sums

SIZE = 4


def _repeats(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """1 for each word that repeats the one before it in its text, and each row's offsets among the words."""
    words, at = word_hashes(data, offsets)
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    again[at[:-1][at[:-1] < len(words)]] = 0
    return again, at


def _bins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Character n-grams, and for each word whether it repeats the one before."""
    again, at = _repeats(data, offsets)
    first = np.zeros(len(again), bool)
    first[at[:-1][at[:-1] < len(again)]] = True
    return np.concatenate([grams(data, offsets, SIZE, lower=False), BINS + again[~first]])


def _weights(ratio: np.ndarray, scale: float):
    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                again, at = _repeats(data, offsets)
                sums = row_sums(ratio[grams(data, offsets, SIZE, lower=False)], offsets) / np.maximum(np.diff(offsets), 1)
                sums += row_sums(ratio[BINS + again], at) / np.maximum(np.diff(at), 1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], pa.array(scale * sums)], ["doc_id", "mark", "log_weight"])
    return run


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a stored column, found by counting in ever narrower ranges; infinity if k is 0."""
    if k < 1:
        return float("inf")
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / 1000
        if low + width <= low:
            break
        part = F.least(F.lit(999), F.floor((F.col(column) - low) / width))
        inside = rows.where(F.col(column).between(low, high))
        parts = inside.groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("part")).collect()
        for r in parts:
            if above + r.n >= k:
                low, high = r.low, r.high
                break
            above += r.n
    return float("inf") if low is None else low


def parting_weight(scored: DataFrame, labelled: DataFrame) -> float:
    """The log weight that parts wanted from unwanted labelled documents with the fewest errors.

    Minus infinity if nothing labelled is better left out.
    """
    gain = F.sum(F.when(F.col("wanted"), 1).otherwise(-1)).alias("gain")
    known = scored.join(labelled.where("wanted is not null"), "doc_id")
    # Log weights are means of bounded ratios, so their tenths are few whatever the number of documents.
    parts = known.groupBy(F.floor(F.col("log_weight") * 10).alias("tenths")).agg(gain).orderBy("tenths").collect()
    total = best = 0
    first = len(parts)
    for i in reversed(range(len(parts))):
        total += parts[i].gain
        if total >= best:
            best, first = total, i
    if first == 0:
        return float("-inf")
    # Halfway between the labelled neighbours: others of their kind lie a little beyond them.
    return (parts[first - 1].tenths + 1 + parts[first].tenths) / 20 if first < len(parts) else float("inf")


def resample(docs: DataFrame, target: DataFrame, share: float | None = None, scale: float = 100.0, id_col: str = "doc_id",
             text_col: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, mark, log_weight, selected) for every row of ``docs``; ``mark`` tells texts of one id apart.

    Two generative models count hashed n-grams over all of ``docs`` and over
    all of ``target`` (a column ``text``). A document's log weight is ``scale`` times
    the mean log ratio of its n-grams, so length does not count. The ``share``
    of documents with the largest weight plus Gumbel noise is selected, which
    samples without replacement in proportion to the weights. The noise comes
    from the row's hash: reruns agree. Null and empty texts have weight 0.

    Without a ``share``, as many are selected as have at least the log weight
    that best parts the ``labelled`` documents (doc_id, wanted), so the labels
    need not have the same mixture as ``docs``.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    raw, good = (counted(t, _bins, BINS + 2) for t in (source, target))
    ratio = np.zeros(BINS + 2)
    for part in (slice(0, BINS), slice(BINS, None)):
        smooth = [(x[part] + 1) / (x[part] + 1).sum() for x in (good, raw)]
        ratio[part] = np.log(smooth[0] / smooth[1])
    scored = source.mapInArrow(_weights(ratio.astype(np.float32), scale), "doc_id long, mark long, log_weight double")
    chance = (F.pmod(F.xxhash64("doc_id", "mark", F.lit(5)), F.lit(2**40)) + 0.5) / 2**40
    scored = staged(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(chance))), "quality")
    if share is None:
        number = scored.where(F.col("log_weight") >= parting_weight(scored, labelled)).count()
    else:
        number = round(share * scored.count())
    least = kth_largest(scored, "key", number)
    return scored.select("doc_id", "mark", "log_weight", (F.col("key") >= least).alias("selected"))


def good_texts(docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """Texts labelled good and not toxic, and (doc_id, wanted) for every labelled document.

    At most ``sample_rows`` labelled documents, picked by hash, give their
    texts; their ids are so few that no text is shuffled to find them.
    ``wanted`` is null where a missing label leaves it open.
    """
    wanted = (F.col("quality") == 1) & (F.col("toxic") == 0)
    marks = labels.groupBy("doc_id").agg(
        F.when(~F.bool_and(wanted), False).when(F.count(wanted) == F.count("*"), True).alias("wanted"))
    chosen = marks.where("wanted").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.join(F.broadcast(chosen), "doc_id").select("text"), marks


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's weight against the texts labelled good, and whether it is selected."""
    docs = read_table(spark, tables_dir, "documents")
    target, labelled = good_texts(docs, read_table(spark, tables_dir, "labels"))
    return resample(docs, target, labelled=labelled).drop("mark")
