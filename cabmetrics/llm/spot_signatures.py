"""Document fingerprints from spot signatures.

Common words anchor the signatures: each anchor is chained with the content words that follow
it. The start of a text counts as an anchor too, so only texts without any word have no
signature. The fingerprint is the sorted set of 32-bit signature hashes in hexadecimal;
texts with the same words have the same fingerprint, a text without words has an empty one.

Two fingerprints are compared by Jaccard similarity. Sets whose sizes lie too far apart can't
reach the least similarity asked for and aren't compared.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.units import released

# Frequent function words of English, German, French and Spanish, and the bar between table cells.
ANCHORS = frozenset(
    "| a an and are as at be by for from in is it of on or that the this to was with"
    " auf das dem den der des die ein eine im ist mit nicht sich und von zu"
    " au aux dans du elle en est et il la le les par pas pour que qui sur un une"
    " al con de del el es las lo los no para por se su una y".split()
)
CHAIN = 2

_WORD = re.compile(r"\w+|\|")


def signatures(text: str, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct hashes of the anchors with the ``chain`` content words after each."""
    anchors, content = [("", 0)], []
    for word in _WORD.findall(text.lower()):
        if word in ANCHORS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    if not content:
        content = [word for word, _ in anchors[1:]]
        anchors = anchors[:1] if content else []
    spots = {" ".join((word, *content[i : i + chain])) for word, i in anchors if i < len(content)}
    return np.unique(np.array([zlib.crc32(spot.encode()) for spot in spots], ">u4"))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, 1 for two empty ones; 0 where it is below ``least``."""
    few, many = sorted((len(a), len(b)))
    if not many:
        return 1.0
    if few < least * many:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    similarity = shared / (few + many - shared)
    return similarity if similarity >= least else 0.0


def edited_text(text: str, donor: str) -> str:
    """``text`` with its second half overwritten by the start of ``donor``."""
    half = len(text) // 2
    return text[: len(text) - half] + donor[:half]


_SCHEMA = (
    "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def fingerprint_with_neighbours(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranges: int | None = None,
) -> DataFrame:
    """Fingerprint each text, and measure how it holds up against an edit and a stranger.

    The stranger is the next document in descending id order (after the last, the first), and
    the edit overwrites the second half of the text with the stranger's start. Repeated ids
    are ordered by text and null ids come last; a null text counts as empty.

    Texts are shuffled once, into ``ranges`` id ranges (default: the session's shuffle
    partitions). The first document of each range is also sent to the range before, whose last
    document needs it; so the ids that reach the driver are one per range.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = source.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or []
    edges = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        ascending = np.searchsorted(edges, ids.fill_null(0).to_numpy(zero_copy_only=False))
        place = np.where(ids.is_null().to_numpy(zero_copy_only=False), len(edges) + 1, len(edges) - ascending)
        return pa.array(place, pa.int32())

    ranged = source.withColumn("place", range_of("doc_id"))
    firsts = {
        row.place: row.first
        for row in source.select("doc_id").withColumn("place", range_of("doc_id"))
        .groupBy("place").agg(F.max("doc_id").alias("first")).collect()
    }
    order = sorted(firsts)
    before = {place: order[i - 1] for i, place in enumerate(order)}
    number = {place: i for i, place in enumerate(order)}
    heads = [(place, firsts[place], number[before[place]], number[place]) for place in order]
    schema = "place int, first long, before int, own int"
    sent = (
        ranged.join(F.broadcast(spark.createDataFrame(heads, schema)), "place")
        .withColumn("own_row", F.struct(F.col("own").alias("to"), F.lit(False).alias("copy")))
        .withColumn("copy_row", F.struct(F.col("before").alias("to"), F.lit(True).alias("copy")))
        .withColumn(
            "sent",
            F.explode(
                F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array("own_row", "copy_row"))
                .otherwise(F.array("own_row"))
            ),
        )
        .select("sent.to", "sent.copy", "doc_id", "text")
        .repartitionById(max(1, len(order)), F.col("to"))
        .sortWithinPartitions("copy", F.desc_nulls_last("doc_id"), "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done = None, False
        for rows in released(batches):
            found = []
            for copy, doc_id, text in zip(rows["copy"], rows["doc_id"], rows["text"]):
                if done:
                    break
                text = text.as_py()
                spots = signatures(text)
                if last:
                    last_id, last_text, last_spots = last
                    edited = edited_text(last_text, text)
                    edited_spots = signatures(edited)
                    found.append(
                        (
                            last_id,
                            len(last_text),
                            edited,
                            last_spots.tobytes().hex(),
                            edited_spots.tobytes().hex(),
                            likeness(last_spots, edited_spots),
                            likeness(last_spots, spots),
                        )
                    )
                last, done = (doc_id.as_py(), text, spots), copy.as_py()
            columns = list(zip(*found)) or [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    kinds = [{"long": pa.int64(), "double": pa.float64()}.get(f.split()[1], pa.string()) for f in _SCHEMA.split(", ")]
    return sent.mapInArrow(compare, _SCHEMA)
