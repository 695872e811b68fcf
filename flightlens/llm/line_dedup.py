"""Remove lines that recur across a corpus, such as menus, notices and licences, from all documents but one."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    xxhash64,
)

from flightlens.functions.values import named
from flightlens.llm.bloom import BITS_PER_KEY, find_duplicate_candidates
from flightlens.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    join_lookup,
    text_or_empty,
    unused_column_name,
)
from flightlens.runtime import Scratch, broadcast_if_small, store

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _fingerprint_lines(
    docs: DataFrame, identity: dict[str, Column], text: Column, min_chars: int
) -> DataFrame:
    """The ``line_no`` and the key's SHA-256 ``digest`` of every line that is long enough to count."""
    lines = docs.select(
        *[value.alias(name) for name, value in identity.items()], text.alias("text")
    ).select(*identity, posexplode(split("text", "\n")).alias("line_no", "line"))
    stripped = btrim("line", lit(WHITE_SPACE))
    digest = unhex(sha2(ascii_lower(stripped), 256))
    return lines.filter(length(stripped) >= min_chars).select(
        *identity, "line_no", digest.alias("digest")
    )


def _confirm_duplicates(
    suspects: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """The ``digest`` of each key that enough documents hold, and the id of the ``keeper`` among them."""
    choose = {"first": F.min, "last": F.max}[keep]
    holders = suspects.select("digest", "id").distinct().groupBy("digest")
    counted = holders.agg(count("*").alias("n_documents"), choose("id").alias("keeper"))
    return counted.filter(col("n_documents") >= min_documents).select(
        "digest", "keeper"
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep: Literal["first", "last"] = "first",
    bits_per_line: float = BITS_PER_KEY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rewrite ``text`` without its repeated lines, and add ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line stripped of ASCII white space, with A to Z lower-cased. A key of at least ``min_chars``
    code points in at least ``min_documents`` documents stays only in the first or last of them by id, as often as it
    occurs there. Two Bloom filters rule out nearly all single lines; only the rest are grouped, by full digest.

    Every row is returned, even if no line is left. Null is the empty text, which has one line. Rows that share an
    id count as one document, and so do those without an id, which keep a line only if no other document has it.
    Columns that bear the name of an added one are replaced.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            "min_documents must be at least 2, and keep 'first' or 'last'."
        )
    identity = {"id": named(key), "text_hash": xxhash64(text_or_empty(text))}
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = store(
            _fingerprint_lines(docs, identity, text_or_empty(text), min_chars)
        )
        suspects = store(
            find_duplicate_candidates(fingerprints, col("digest"), bits_per_line)
        )
        scratch.release(fingerprints)
        repeats = suspects.join(
            broadcast_if_small(_confirm_duplicates(suspects, min_documents, keep)),
            "digest",
        )
        surplus = repeats.filter(~col("id").eqNullSafe(col("keeper"))).groupBy(
            *identity
        )
        losses = scratch.keep(
            store(surplus.agg(collect_set("line_no").alias("line_nos")))
        )

    loss = unused_column_name(docs)
    rows = join_lookup(docs, losses, identity, loss)
    lines = unused_column_name(rows)
    dropped = coalesce(col(loss)["line_nos"], array().cast("array<int>"))
    remaining = array_except(sequence(lit(0), size(lines) - 1), dropped)
    results = {
        text: array_join(
            transform(remaining, lambda line_no: col(lines)[line_no]), "\n"
        ),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": size(dropped).cast("bigint"),
    }
    # A generator's output is never inlined, so the text is split once and not again for every line that is picked.
    rows = rows.withColumn(lines, explode(array(split(text_or_empty(text), "\n"))))
    return rows.withColumns(results).drop(loss, lines)
