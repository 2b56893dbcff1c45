"""Selecting and parsing patient bundle files.

A bundle file is one JSON document: a ``Bundle`` whose ``entry`` array holds
mixed resources in no fixed order.  Only the fields the jobs read are parsed;
keys whose shape varies between resource types (``address`` is a list on a
Patient but an object on a Location) are read as VARIANT so that one resource
cannot make a valid bundle look corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUNDLE_FOLDER = "fhir/"
BUNDLE_SUFFIX = ".json"

RESOURCE_TYPE = (
    "struct<resourceType: string, id: string, gender: string, birthDate: string, "
    "address: variant, class: variant, period: variant, reasonCode: variant>"
)
# The body is parsed as the first element of an array whose second is a marked
# end.  A second document, trailing text, a body that closes the array early, or
# nothing at all then fails to parse or leaves the end out of its place.
END_MARK = "_end_of_body"
DOCUMENTS_TYPE = f"array<struct<entry: array<struct<resource: {RESOURCE_TYPE}>>, {END_MARK}: boolean>>"


def linked_documents_type() -> str:
    """The document type with what links entries: their addresses, the encounter they refer to and their code."""
    return DOCUMENTS_TYPE.replace("struct<resource:", "struct<fullUrl: string, resource:").replace(
        "reasonCode: variant", "reasonCode: variant, encounter: variant, code: variant")


def in_bundle_folder(path: Column, folder: str = BUNDLE_FOLDER, suffix: str = BUNDLE_SUFFIX) -> Column:
    """True for files directly in ``folder`` (no deeper '/') whose name ends in ``suffix``."""
    return (
        path.startswith(folder)
        & path.endswith(suffix)
        & (F.locate("/", path, len(folder) + 1) == 0)
    )


def select_bundle_files(files: DataFrame, folder: str = BUNDLE_FOLDER, suffix: str = BUNDLE_SUFFIX) -> DataFrame:
    """Rows of the listing that a run reads (duplicates of a listed path remain)."""
    return files.where(in_bundle_folder(F.col("path"), folder, suffix))


def scan_json_bundles(files: DataFrame, folder: str = BUNDLE_FOLDER, suffix: str = BUNDLE_SUFFIX) -> DataFrame:
    """One row per distinct selected path with its sender, arrival time and size in bytes.

    The body is reduced to its byte length and hash before the shuffle, so
    file contents never cross the network.
    """
    rows = select_bundle_files(files, folder, suffix).select(
        "path", "sender", "received_at", listing_version().alias("_version"),
        F.octet_length("body").cast("long").alias("bytes"))
    return latest_per_path(rows, F.col("sender").alias("sender"), F.col("received_at").alias("received_at"),
                           F.col("bytes").alias("bytes"))


def parse_documents(body: Column, document_type: str = DOCUMENTS_TYPE) -> Column:
    return F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{END_MARK}":true}}]')), document_type,
                       {"allowSingleQuotes": "false"})


def is_single_object(docs: Column) -> Column:
    """The parsed body is exactly one JSON object."""
    return F.coalesce((F.size(docs) == 2) & F.get(docs, 0).isNotNull() & F.get(docs, 0)[END_MARK].isNull()
                      & F.get(docs, 1)[END_MARK], F.lit(False))


def listing_version() -> Column:
    """Order of the listed copies of one path: the latest arrival wins, then the body's hash, then the sender.

    A path may be listed more than once; the folder holds one file per path,
    so the most recently received copy is the one read.  Identical copies
    have equal versions and collapse into one; between copies that differ
    only by a missing sender, the one naming its sender wins.
    """
    return F.struct(F.col("received_at").alias("received_at"), F.xxhash64("body").alias("digest"),
                    F.col("sender").alias("sender"))


def parse_bundles(files: DataFrame, keep=("path", "sender", "received_at"), document_type: str = DOCUMENTS_TYPE) -> DataFrame:
    """Parse each listed row's body.

    Adds ``_version`` (see ``listing_version``), ``readable`` (the body is one
    JSON object) and ``entry`` (its entries).  Every listed row stays, so that
    the latest copy of a path can be chosen even when it is unreadable.
    """
    docs = parse_documents(F.col("body"), document_type)
    return (
        files.select(*keep, listing_version().alias("_version"), docs.alias("_docs"))
        .select(*keep, "_version", is_single_object(F.col("_docs")).alias("readable"),
                F.get(F.col("_docs"), 0)["entry"].alias("entry"))
    )


def parsed_bundles(files: DataFrame, folder: str = BUNDLE_FOLDER, suffix: str = BUNDLE_SUFFIX,
                   document_type: str = DOCUMENTS_TYPE) -> DataFrame:
    """Selected listing rows, parsed; no shuffle happens here."""
    return parse_bundles(select_bundle_files(files, folder, suffix), document_type=document_type)


def latest_per_path(rows: DataFrame, *cols: Column) -> DataFrame:
    """One row per path with ``cols`` taken from its latest listed copy.

    This is the only shuffle of the bundle jobs before their own grouping: it
    carries the small per-file results (never bodies), keyed by path, and
    combines copies map-side.
    """
    # The payload is projected first, so the aggregation (sort based, as its
    # buffer holds nested values) moves compact rows, never parsed documents.
    payload = rows.select("path", "_version", F.struct(*cols).alias("_payload"))
    packed = F.max_by(F.col("_payload"), F.col("_version")).alias("_latest")
    return payload.groupBy("path").agg(packed).select("path", "_latest.*")
