"""Language identification by Bayesian fusion of evidence.

Four kinds of evidence give each language a log-likelihood, and their sum a posterior:

* the text, by byte trigrams learned from a sample of documents that declare their language,
* the language that the document or its markup declares,
* the suffix of its address, such as `.fr`,
* its host, by how many of the host's texts are in each language, smoothed by its domain and that by all texts.

What declarations, suffixes and hosts are worth is counted over all documents, by what their texts alone say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyhealth.llm import words
from countyhealth.llm.main_text import extract_main_text
from countyhealth.session import materialize
from countyhealth.sources.tables import read_table

#: Documents of each declared language from which trigrams are learned, about.  All evidence else covers all documents.
SAMPLE = 5_000
CELLS = 1 << 16
#: A language counts if so many documents declare it, however many others there are.
ENOUGH = 5
#: A declared language: a code of two or three letters, with or without a region or script after it.
CODE = r"^\s*([A-Za-z]{2,3})(?:[-_].*)?$"
#: Overlapping trigrams repeat each other, so each counts for less than independent evidence.
TRIGRAM = 0.25
#: Documents that a domain speaks for in a host's prior, and all texts in a domain's.
SMOOTHING = 10.0
SURE = 0.5


def trigrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the byte trigrams of all texts, and which text each belongs to.

    Case, and runs of characters that are no letters, make no difference.
    """
    data = np.frombuffer(b" ".join([b"", *[t or b"" for t in texts], b""]).translate(words.FOLD), np.uint8)
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    keep = np.flatnonzero(letter | np.concatenate([[True], letter[:-1]]))
    data = np.where(letter, data, 32)[keep].astype(np.uint32)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    owner = np.searchsorted(ends, np.maximum(keep[1:-1] - 1, 0), side="right")
    cells = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77) ^ data[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    inner = (data[1:-1] != 32) & (owner < len(texts))
    return cells[inner], owner[inner]


def trigram_weights(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and for each cell its log-likelihoods, from docs (text, declared)."""
    counts = docs.where("declared is not null").groupBy("declared").count()
    known = {r[0]: r[1] for r in counts.where(F.col("count") >= ENOUGH).collect()}
    names = sorted(known)
    # Each language's sample is drawn from its own documents.
    limits = F.array(*[F.lit(int(min(1.0, SAMPLE / known[name]) * (1 << 30))) for name in names])
    limit = F.get(limits, (F.array_position(F.array(*map(F.lit, names)), F.col("declared")) - 1).cast("int"))
    chosen = docs.where(F.col("declared").isin(names) & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < limit)) if names else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(names), CELLS), np.int64)
        for batch in batches:
            of = np.array([names.index(d) for d in batch.column(1).to_pylist()], np.int64)
            at = 0
            for piece in words.pieces(batch.column(0)):
                cells, owner = trigrams(piece)
                table += np.bincount(of[at:at + len(piece)][owner] * CELLS + cells, minlength=table.size).reshape(table.shape)
                at += len(piece)
        name, cell = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(cell), pa.array(table[name, cell])], ["name", "cell", "n"])

    table = np.full((len(names), CELLS), 0.1)
    if names:
        for name, cell, n in chosen.mapInArrow(run, "name long, cell long, n long").groupBy("name", "cell").agg(F.sum("n")).toLocalIterator():
            table[name, cell] += n
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32).T


def identify_languages(docs: DataFrame, text: Column, declared: Column, host: Column, domain: Column | None = None, suffix: Column | None = None,
                       sure: float = SURE) -> DataFrame:
    """Return (row, language, probability, accepted), `row` holding all columns of a document.

    A document is accepted if its text has letters and its most likely language has a probability of `sure` or more.
    Null, empty and letterless texts have no language and are rejected, as is everything if no document declares its
    language.  Evidence that is null counts for nothing, as do declarations that are no language codes.  Between equally likely languages the first by name wins.
    """
    words.bound_batches(docs.sparkSession)
    none = F.lit(None).cast("string")
    clean = lambda c: F.lower(F.regexp_extract(F.trim(c.cast("string")), CODE, 1))
    rows = docs.select(F.struct("*").alias("row"), text.cast("string").alias("text"), F.when(clean(declared) != "", clean(declared)).alias("declared"),
                       host.cast("string").alias("host"), (none if domain is None else domain).alias("domain"), (none if suffix is None else suffix).alias("suffix"))
    names, weights = trigram_weights(rows.select("text", "declared"))
    if not names:
        return rows.select("row", none.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))

    @F.arrow_udf("array<double>")
    def likelihoods(column: pa.Array) -> pa.Array:
        out = []
        for piece in words.pieces(column):
            cells, owner = trigrams(piece)
            sums = np.stack([np.bincount(owner, weights[cells, k], len(piece)) for k in range(len(names))], axis=1) * TRIGRAM
            some = np.bincount(owner, minlength=len(piece)) > 0
            out += [s if has else None for s, has in zip((sums - sums.max(axis=1, keepdims=True)).tolist(), some)]
        return pa.array(out, pa.list_(pa.float64()))

    places = range(len(names))
    guess = F.array_position("by_text", F.array_max("by_text")) - 1
    seen = materialize(rows.select(likelihoods("text").alias("by_text"), "declared", "host", "domain", "suffix").where("by_text is not null")
                       .groupBy(guess.alias("guess"), "declared", "host", "domain", "suffix").agg(F.count("*").alias("n")), "evidence")
    spread = lambda: F.array(*[F.sum(F.when(F.col("guess") == k, F.col("n")).otherwise(0)).cast("double") for k in places])
    totals = [float(x) for x in seen.agg(spread()).first()[0] or [0.0] * len(names)]
    overall = F.array(*[F.lit((t + 1) / (sum(totals) + len(names))) for t in totals])

    def smoothed(counts: str, prior: Column) -> Column:
        """Shares of a group, `prior` speaking for SMOOTHING more documents."""
        whole = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / (whole + SMOOTHING))

    # What a declaration or suffix says: how likely texts of each language carry it.
    def carried(name: str) -> DataFrame:
        groups = seen.where(F.col(name).isNotNull()).groupBy(name).agg(spread().alias("counts"))
        return groups.select(F.col(name).alias(f"of_{name}"), F.array(*[
            F.ln((F.get("counts", F.lit(k)) + 0.5) / (totals[k] + 1)) for k in places]).alias(f"by_{name}"))

    domains = seen.groupBy("domain").agg(spread().alias("counts")).select(F.col("domain").alias("of_domain"), smoothed("counts", overall).alias("prior"))
    hosts = seen.groupBy("host", "domain").agg(spread().alias("counts")).join(domains, F.col("domain").eqNullSafe(F.col("of_domain")))
    hosts = hosts.select(F.col("host").alias("of_host"), "of_domain", F.transform(smoothed("counts", F.col("prior")), F.ln).alias("by_host"))
    tables = [materialize(t, "evidence") for t in (carried("declared"), carried("suffix"), hosts)]
    fused = (rows.join(tables[0], F.col("declared") == F.col("of_declared"), "left").join(tables[1], F.col("suffix") == F.col("of_suffix"), "left")
             .join(tables[2], F.col("host").eqNullSafe(F.col("of_host")) & F.col("domain").eqNullSafe(F.col("of_domain")), "left")
             .withColumn("by_text", likelihoods("text")))
    nothing = F.array(*[F.lit(0.0)] * len(names))
    total = F.col("by_text")
    for name in ("by_declared", "by_suffix", "by_host"):
        total = F.zip_with(total, F.coalesce(name, nothing), lambda a, b: a + b)
    fused = fused.select("row", total.alias("total")).withColumn("best", F.array_max("total"))
    probability = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best")))
    language = F.get(F.array(*map(F.lit, names)), (F.array_position("total", F.col("best")) - 1).cast("int"))
    return fused.select("row", language.alias("language"), F.coalesce(probability, F.lit(0.0)).alias("probability"),
                        F.coalesce(probability >= sure, F.lit(False)).alias("accepted"))


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Languages of documents (text, lang, source), a document's source being its host."""
    return identify_languages(docs, F.col("text"), F.col("lang"), F.col("source"))


def identify_page_languages(pages: DataFrame, text: str = "text", html: str = "html", url: str = "url") -> DataFrame:
    """Languages of web pages with their main text: by markup, address suffix and host as well."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    return identify_languages(
        pages, F.col(text), F.nullif(F.regexp_extract(html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-zA-Z]+)""", 1), F.lit("")), host,
        F.substring_index(host, ".", -2), F.nullif(F.substring_index(host, ".", -1), F.lit("")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the `documents` table."""
    return identify_document_languages(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).select(
        "row.doc_id", "language", "probability", "accepted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page of the `pages` table, by its main text and all that surrounds it."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return identify_page_languages(pages).select("row.page_id", "row.url", "language", "probability", "accepted")
