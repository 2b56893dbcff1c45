"""Spelling variants: words that differ by one letter, grouped under the most frequent spelling.

Two words that differ by one inserted, deleted or replaced letter have letter counts at a squared distance of 2 at most.
So words are cut into blocks by how many letters they have of each of GROUPS groups of the alphabet.  A near word lies in
the same block, or in one with a letter less in one group, or with a letter moved from one group to another.  Blocks
are cut into slices of about SLICE words, and each pair of slices that may hold near words is one row.  Its matrix
product of letter counts gives all squared distances at once; the few pairs at 2 or less are compared letter by letter.

No pair of words ever leaves its task: a row gives one summary for each of its words, and these are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyhealth.llm.words import bound_batches
from countyhealth.session import materialize

#: The letters that words are made of; only A-Z are folded to lower case.
LETTERS = "a-zÀ-ÿ"
RUN = f"[A-Z{LETTERS}]+"
ALPHABET = [*map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(0xC0, 0x100))]
GROUPS = 5
SLICE = 1000


def runs(text: Column) -> Column:
    """The maximal runs of letters of a text, A-Z in lower case."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.regexp_extract_all(F.translate(text.cast("string"), upper, upper.lower()), F.lit(RUN), F.lit(0))


def frequent_words(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3) -> DataFrame:
    """Return (word, n): words of at least `letters` letters that occur `times` times or more in all texts."""
    found = docs.select(F.explode(runs(F.col(text))).alias("word")).where(F.length("word") >= letters)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def sliced(counted: DataFrame) -> DataFrame:
    """Return (block, slice, words, counts): the words of each block in slices of about SLICE."""
    size = F.length("word")
    groups = ["".join(ALPHABET[k::GROUPS]) for k in range(GROUPS)]
    block = F.array(*[size - F.length(F.translate("word", letters, "")) for letters in groups])
    keyed = counted.select("word", "n", block.alias("block"))
    sizes = keyed.groupBy("block").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    return (keyed.join(sizes, "block").groupBy("block", F.pmod(F.xxhash64("word"), "slices").alias("slice"))
            .agg(F.collect_list(F.struct("word", "n")).alias("of")).select("block", "slice", F.col("of.word").alias("words"), F.col("of.n").alias("counts")))


def slice_pairs(slices: DataFrame) -> DataFrame:
    """Pairs (block, slice, other_block, other_slice) that may hold near words, each pair once."""
    moved = lambda *steps: F.array(*[F.get("block", F.lit(k)) + steps.count(k) - steps.count(~k) for k in range(GROUPS)])
    around = [moved(), *[moved(~k) for k in range(GROUPS)], *[moved(~a, b) for a, b in combinations(range(GROUPS), 2)]]
    one = slices.select("block", "slice", F.explode(F.array(*around)).alias("other_block"))
    other = slices.select(F.col("block").alias("other_block"), F.col("slice").alias("other_slice"))
    return one.join(other, "other_block").where("block <> other_block or slice <= other_slice")


def code_points(words: pa.Array) -> np.ndarray:
    """Words of equal length as rows of code points."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    at = np.searchsorted(alphabet, points) + np.arange(len(points))[:, None] * len(alphabet)
    return np.bincount(at.reshape(-1), minlength=len(points) * len(alphabet)).reshape(len(points), -1).astype(np.float32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of a and b differ by exactly one letter; b's are as long or one shorter."""
    size = b.shape[1]
    if a.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    none = np.ones((len(a), 1), bool)
    start = np.argmax(np.hstack([a[:, :size] != b, none]), axis=1)
    end = np.argmax(np.hstack([(a[:, 1:] != b)[:, ::-1], none]), axis=1)
    return start + end >= size


def near_pairs(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words in two slices, or in one slice that is given twice."""
    alphabet = np.unique(np.concatenate([a.reshape(-1), b.reshape(-1)]))
    x, y = letter_counts(a, alphabet), letter_counts(b, alphabet)
    distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance <= 2)
    if same:
        i, j = i[i < j], j[i < j]
    near = one_edit(a[i], b[j])
    return i[near], j[near]


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near words in a pair of slices: their number, and the most frequent one."""
    for batch in batches:
        found = []
        for row in range(len(batch)):
            same = batch["same"][row].as_py()
            (a, n), (b, m) = ((batch[w][row].values, batch[c][row].values.to_numpy()) for w, c in (("words", "counts"), ("other_words", "other_counts")))
            i, j = near_pairs(code_points(a), code_points(b), same)
            if not len(i):
                continue
            words, counts = pa.concat_arrays([a, b]), np.concatenate([n, m])
            word, near = np.concatenate([i, j + len(a)]), np.concatenate([j + len(a), i])
            if same:
                word, near = word % len(a), near % len(a)
            rank = np.empty(len(words), np.int64)
            rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
            order = np.lexsort([rank[near], -counts[near], word])
            word, near = word[order], near[order]
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            found.append(pa.RecordBatch.from_arrays([
                words.take(pa.array(word[first])), pa.array(np.diff(np.append(first, len(word)))), words.take(pa.array(near[first])),
                pa.array(counts[near[first]])], ["word", "n_near", "best", "best_n"]))
        yield from found


def near_words(counted: DataFrame) -> DataFrame:
    """Return (word, n_near, best, best_n) for words (word, n) that have near words.

    best is the most frequent near word, of equally frequent ones the first in code-point order.
    """
    bound_batches(counted.sparkSession, 200)
    slices = materialize(sliced(counted), "slices")
    other = slices.toDF("other_block", "other_slice", "other_words", "other_counts")
    rows = (slice_pairs(slices.select("block", "slice")).join(slices, ["block", "slice"]).join(other, ["other_block", "other_slice"])
            .select("words", "counts", "other_words", "other_counts", F.expr("block = other_block and slice = other_slice").alias("same")))
    best = F.min_by(F.struct("best", "best_n"), F.struct(-F.col("best_n"), "best"))
    return (rows.mapInArrow(summaries, "word string, n_near long, best string, best_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one; return (word, root).

    Every round doubles the number of steps taken.  Forms must not lead back to a word.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3, ratio: int = 2) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for the frequent words of all texts.

    form is the most frequent word that differs by one letter, if it occurs at least `ratio` (2 or more) times as often
    as the word; else null.  root is where forms lead in the end, the word itself if it has none.  A null text has no
    words; other columns of docs don't matter.
    """
    counted = materialize(frequent_words(docs, text, letters, times), "words")
    near = counted.join(near_words(counted), "word", "left")
    named = F.col("best_n") >= ratio * F.col("n")
    rows = materialize(near.select("word", F.when(named, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(named, F.col("best_n")).alias("form_n")), "variants")
    return rows.join(roots(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
